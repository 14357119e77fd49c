-- Availability of each scored location-week with stock curves as a step function over its breakpoints.
-- Tables: menu_days, curves.  Dialect: DuckDB.
WITH counts AS (
    SELECT location, week_start, x, count(*) FILTER (WHERE y >= 1) AS in_stock,
           count(DISTINCT product) AS products_here
    FROM {inventory_breakpoint_grid}
    GROUP BY ALL
),
products AS (
    SELECT location, week_start, max(products_here) AS products FROM counts GROUP BY ALL
)
SELECT c.location, c.week_start, c.x AS x_from,
       lead(c.x, 1, 10080) OVER (PARTITION BY c.location, c.week_start ORDER BY c.x) AS x_to,
       c.in_stock, p.products,
       c.in_stock::DOUBLE / nullif(p.products, 0) AS ratio
FROM counts c JOIN products p USING (location, week_start)
