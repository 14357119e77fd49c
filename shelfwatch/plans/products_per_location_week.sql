-- Distinct non-null products with a stock curve per location-week.
WITH a AS (SELECT DISTINCT location, product, inventory_curve_id, consumption_profile_curve_id FROM menu_days)
SELECT a.location, c.week_start, count(DISTINCT a.product) AS products
FROM a JOIN curves c ON c.curve_type = 'inventory' AND c.curve_id = a.inventory_curve_id
WHERE a.location IS NOT NULL AND c.week_start IS NOT NULL
GROUP BY a.location, c.week_start
