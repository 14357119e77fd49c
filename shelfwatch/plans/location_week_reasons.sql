-- Location-weeks the scoring job sets aside, with every reason.
WITH a AS (SELECT DISTINCT location, product, inventory_curve_id, consumption_profile_curve_id FROM menu_days),
p AS (SELECT DISTINCT location, consumption_profile_curve_id FROM menu_days),
stock AS (
    SELECT a.location, a.inventory_curve_id AS id, c.week_start, c.x, c.y FROM a JOIN curves c
      ON c.curve_type = 'inventory' AND c.curve_id = a.inventory_curve_id
),
demand AS (
    SELECT p.location, p.consumption_profile_curve_id AS id, c.week_start, c.x, c.y FROM p JOIN curves c
      ON c.curve_type = 'consumption_profile' AND c.curve_id = p.consumption_profile_curve_id
),
attached AS (
    SELECT *, 'inventory' AS t FROM stock UNION ALL SELECT *, 'consumption_profile' FROM demand
),
copies AS (SELECT curve_type AS t, curve_id AS id, week_start, count(*) AS n FROM curves GROUP BY ALL),
reasons AS (
    SELECT location, week_start, 'endpoint' AS reason FROM attached
    WHERE x IS NULL OR len(x) = 0 OR list_min(x) <> 0 OR list_max(x) <> 10079
    UNION ALL SELECT location, week_start, 'length' FROM attached
    WHERE coalesce(len(x), 0) <> coalesce(len(y), 0)
    UNION ALL SELECT location, week_start, 'repeated_minute' FROM attached
    WHERE len(x) <> len(list_distinct(x))
    UNION ALL SELECT location, week_start, 'missing_demand_endpoint' FROM demand
    WHERE x IS NOT NULL AND y IS NOT NULL AND len(list_filter(range(1, least(len(x), len(y)) + 1),
              lambda i: x[i] IN (0, 10079) AND (y[i] IS NULL OR isnan(y[i])))) > 0
    UNION ALL SELECT a.location, a.week_start, 'duplicate_curve_id' FROM attached a
    JOIN copies c ON c.t = a.t AND c.id = a.id AND c.week_start = a.week_start WHERE c.n >= 2
    UNION ALL SELECT location, week_start, 'inventory_id_reused' FROM stock
    WHERE id IN (SELECT inventory_curve_id FROM a WHERE inventory_curve_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)
    UNION ALL SELECT location, week_start, 'profile_shared' FROM demand
    WHERE id IN (SELECT consumption_profile_curve_id FROM p GROUP BY 1 HAVING count(*) >= 2)
    UNION ALL SELECT location, week_start, 'two_profiles' FROM demand
    GROUP BY location, week_start HAVING count(DISTINCT id) >= 2
)
SELECT DISTINCT location, week_start, reason FROM reasons
WHERE location IS NOT NULL AND week_start IS NOT NULL
