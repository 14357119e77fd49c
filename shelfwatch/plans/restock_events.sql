-- Knots of scored stock curves whose level rises above the level of the knot before.
-- Tables: menu_days, curves.  Dialect: DuckDB.
WITH scored AS (SELECT location, week_start FROM {location_week_scores}),
assignments AS (
    SELECT DISTINCT location, product, inventory_curve_id FROM menu_days
),
knots AS (
    SELECT a.location, c.week_start, a.product, a.inventory_curve_id, k.kx, k.ky
    FROM assignments a
    JOIN curves c ON c.curve_type = 'inventory' AND c.curve_id = a.inventory_curve_id
    JOIN scored s ON s.location = a.location AND s.week_start = c.week_start,
    LATERAL (SELECT unnest(c.x) AS kx, unnest(c.y) AS ky) k
    WHERE k.kx IS NOT NULL AND k.ky IS NOT NULL AND NOT isnan(k.ky)
),
steps AS (
    SELECT *, lag(ky) OVER (PARTITION BY location, week_start, inventory_curve_id ORDER BY kx) AS before
    FROM knots
)
SELECT location, week_start, product, inventory_curve_id, kx AS x, before AS from_level, ky AS to_level
FROM steps WHERE before IS NOT NULL AND ky > before
