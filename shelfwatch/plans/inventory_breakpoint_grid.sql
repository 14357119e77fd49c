-- Every stock curve's level at every stock breakpoint of its scored location-week.
-- Tables: menu_days, curves.  Dialect: DuckDB.
WITH scored AS (SELECT location, week_start FROM {location_week_scores}),
assignments AS (
    SELECT DISTINCT location, product, inventory_curve_id, consumption_profile_curve_id FROM menu_days
),
stock AS (
    SELECT a.location, a.product, a.inventory_curve_id, a.consumption_profile_curve_id, c.week_start, c.x, c.y
    FROM assignments a
    JOIN curves c ON c.curve_type = 'inventory' AND c.curve_id = a.inventory_curve_id
    JOIN scored s ON s.location = a.location AND s.week_start = c.week_start
),
breakpoints AS (
    SELECT DISTINCT location, week_start, b FROM stock, LATERAL (SELECT unnest(x) AS b) WHERE b IS NOT NULL
),
grid AS (
    SELECT s.location, s.week_start, b.b, s.inventory_curve_id, s.product, s.consumption_profile_curve_id
    FROM stock s JOIN breakpoints b USING (location, week_start)
),
knots AS (
    SELECT s.location, s.week_start, s.inventory_curve_id, k.kx, k.ky
    FROM stock s, LATERAL (SELECT unnest(s.x) AS kx, unnest(s.y) AS ky) k
    WHERE k.kx IS NOT NULL AND k.ky IS NOT NULL AND NOT isnan(k.ky)
)
SELECT g.location, g.week_start, g.b AS x, g.inventory_curve_id, g.product, g.consumption_profile_curve_id,
       k.ky AS y
FROM grid g ASOF LEFT JOIN knots k
  ON k.location = g.location AND k.week_start = g.week_start
 AND k.inventory_curve_id = g.inventory_curve_id AND k.kx <= g.b
