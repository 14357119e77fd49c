-- Attached curves whose minutes do not run from 0 to 10079.
WITH attached AS (
    SELECT * FROM curves WHERE curve_type = 'inventory'
       AND curve_id IN (SELECT inventory_curve_id FROM menu_days WHERE inventory_curve_id IS NOT NULL)
    UNION ALL
    SELECT * FROM curves WHERE curve_type = 'consumption_profile'
       AND curve_id IN (SELECT consumption_profile_curve_id FROM menu_days WHERE consumption_profile_curve_id IS NOT NULL)
)
SELECT DISTINCT curve_id, curve_type, week_start,
       CASE WHEN len(x) > 0 THEN list_min(x) END AS min_x, CASE WHEN len(x) > 0 THEN list_max(x) END AS max_x
FROM attached
WHERE x IS NULL OR len(x) = 0 OR list_min(x) IS DISTINCT FROM 0 OR list_max(x) IS DISTINCT FROM 10079
