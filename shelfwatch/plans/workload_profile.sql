-- Curves, knots and distinct breakpoints per location-week.
WITH a AS (SELECT DISTINCT location, product, inventory_curve_id, consumption_profile_curve_id FROM menu_days),
p AS (SELECT DISTINCT location, consumption_profile_curve_id FROM menu_days),
inv AS (
    SELECT a.location, c.week_start, c.x FROM a JOIN curves c
      ON c.curve_type = 'inventory' AND c.curve_id = a.inventory_curve_id
    WHERE a.location IS NOT NULL AND c.week_start IS NOT NULL
),
dem AS (
    SELECT p.location, c.week_start, c.x FROM p JOIN curves c
      ON c.curve_type = 'consumption_profile' AND c.curve_id = p.consumption_profile_curve_id
    WHERE p.location IS NOT NULL AND c.week_start IS NOT NULL
),
keys AS (SELECT location, week_start FROM inv UNION SELECT location, week_start FROM dem)
SELECT k.location, k.week_start,
       (SELECT count(*) FROM inv i WHERE i.location = k.location AND i.week_start = k.week_start) AS inventory_curves,
       (SELECT coalesce(sum(coalesce(len(i.x), 0)), 0) FROM inv i WHERE i.location = k.location AND i.week_start = k.week_start)::BIGINT AS inventory_knots,
       (SELECT count(DISTINCT b) FROM (SELECT unnest(i.x) AS b FROM inv i WHERE i.location = k.location AND i.week_start = k.week_start)) AS breakpoints,
       (SELECT coalesce(sum(coalesce(len(d.x), 0)), 0) FROM dem d WHERE d.location = k.location AND d.week_start = k.week_start)::BIGINT AS consumption_knots
FROM keys k
