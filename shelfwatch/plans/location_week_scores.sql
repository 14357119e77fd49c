-- Scores of every valid location-week, by the literal per-minute definition.
-- Tables: menu_days, curves.  Dialect: DuckDB.
WITH assignments AS (
    SELECT DISTINCT location, product, inventory_curve_id, consumption_profile_curve_id FROM menu_days
),
stock AS (
    SELECT a.location, a.product, a.inventory_curve_id, c.week_start, c.x, c.y
    FROM assignments a JOIN curves c
      ON c.curve_type = 'inventory' AND c.curve_id = a.inventory_curve_id
),
profiles AS (SELECT DISTINCT location, consumption_profile_curve_id FROM menu_days),
demand AS (
    SELECT p.location, p.consumption_profile_curve_id, c.week_start, c.x, c.y
    FROM profiles p JOIN curves c
      ON c.curve_type = 'consumption_profile' AND c.curve_id = p.consumption_profile_curve_id
),
row_counts AS (
    SELECT curve_type, curve_id, week_start, count(*) AS n FROM curves GROUP BY ALL
),
assignment_counts AS (
    SELECT inventory_curve_id, count(*) AS n FROM assignments
    WHERE inventory_curve_id IS NOT NULL GROUP BY ALL
),
location_counts AS (
    SELECT consumption_profile_curve_id, count(*) AS n FROM profiles GROUP BY ALL
),
flags AS (
    SELECT location, week_start, x, y, 'inventory' AS curve_type, inventory_curve_id AS curve_id FROM stock
    UNION ALL
    SELECT location, week_start, x, y, 'consumption_profile', consumption_profile_curve_id FROM demand
),
bad AS (
    SELECT DISTINCT location, week_start FROM flags f
    WHERE x IS NULL OR len(x) = 0 OR list_min(x) <> 0 OR list_max(x) <> 10079
       OR coalesce(len(x), 0) <> coalesce(len(y), 0)
       OR len(x) <> len(list_distinct(x))
       OR (SELECT n FROM row_counts r WHERE r.curve_type = f.curve_type AND r.curve_id = f.curve_id
            AND r.week_start = f.week_start) >= 2
    UNION
    SELECT location, week_start FROM stock s
    WHERE (SELECT n FROM assignment_counts a WHERE a.inventory_curve_id = s.inventory_curve_id) >= 2
    UNION
    SELECT location, week_start FROM demand d
    WHERE (SELECT n FROM location_counts l WHERE l.consumption_profile_curve_id = d.consumption_profile_curve_id) >= 2
       OR len(list_filter(range(1, least(len(x), len(y)) + 1),
              lambda i: x[i] IN (0, 10079) AND (y[i] IS NULL OR isnan(y[i])))) > 0
    UNION
    SELECT location, week_start FROM demand GROUP BY ALL HAVING count(DISTINCT consumption_profile_curve_id) >= 2
),
scored AS (
    SELECT DISTINCT location, week_start FROM demand
    WHERE location IS NOT NULL AND week_start IS NOT NULL
    EXCEPT SELECT location, week_start FROM bad
),
stock_knots AS (
    SELECT s.location, s.week_start, s.inventory_curve_id, s.product, k.kx AS kx, k.ky AS ky
    FROM stock s JOIN scored USING (location, week_start),
         LATERAL (SELECT unnest(s.x) AS kx, unnest(s.y) AS ky) k
    WHERE k.ky IS NOT NULL AND NOT isnan(k.ky)
),
stock_steps AS (
    SELECT *, lead(kx, 1, 10080) OVER (PARTITION BY location, week_start, inventory_curve_id ORDER BY kx) AS kx_next
    FROM stock_knots
),
in_stock AS (
    SELECT location, week_start, t, count(*) AS n
    FROM stock_steps, LATERAL (SELECT unnest(range(kx, kx_next)) AS t)
    WHERE ky >= 1
    GROUP BY ALL
),
products AS (
    SELECT s.location, s.week_start, count(DISTINCT product) AS n
    FROM stock s JOIN scored USING (location, week_start) GROUP BY ALL
),
demand_knots AS (
    SELECT d.location, d.week_start, k.kx, k.ky
    FROM demand d JOIN scored USING (location, week_start),
         LATERAL (SELECT unnest(d.x) AS kx, unnest(d.y) AS ky) k
    WHERE k.ky IS NOT NULL AND NOT isnan(k.ky)
),
demand_steps AS (
    SELECT *, lead(kx) OVER w AS kx1, lead(ky) OVER w AS ky1
    FROM demand_knots WINDOW w AS (PARTITION BY location, week_start ORDER BY kx)
),
demand_minutes AS (
    SELECT location, week_start, t,
           CASE WHEN kx1 IS NULL THEN ky ELSE ky + (ky1 - ky) * (t - kx) / (kx1 - kx) END AS dm
    FROM demand_steps, LATERAL (SELECT unnest(range(kx, coalesce(kx1, kx + 1))) AS t)
)
SELECT m.location, m.week_start,
       coalesce(sum(coalesce(i.n::DOUBLE / nullif(p.n, 0), 0) * m.dm), 0.0) AS qos
FROM demand_minutes m
LEFT JOIN in_stock i USING (location, week_start, t)
LEFT JOIN products p USING (location, week_start)
GROUP BY ALL
