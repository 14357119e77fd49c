-- Stock curves in stock at each stock breakpoint of a scored location-week.
-- Tables: menu_days, curves.  Dialect: DuckDB.
SELECT location, week_start, x, count(*) FILTER (WHERE y >= 1) AS in_stock
FROM {inventory_breakpoint_grid}
GROUP BY ALL
