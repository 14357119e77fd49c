-- Scores after mending names, missing values and repeated knots and curves.
-- Tables: menu_days, curves.  Dialect: DuckDB.
WITH delivered AS (SELECT location, week_start FROM {location_week_scores}),
named AS (
    SELECT *, lower(regexp_replace(location, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}\x0b]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}\x0b]+$', '', 'g')) AS l,
           lower(regexp_replace(product, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}\x0b]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}\x0b]+$', '', 'g')) AS p
    FROM main.menu_days
),
locations AS (
    SELECT l, location FROM (SELECT l, location, count(*) AS n FROM named WHERE l IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY l ORDER BY n DESC, location) = 1
),
products AS (
    SELECT p, product FROM (SELECT p, product, count(*) AS n FROM named WHERE p IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY p ORDER BY n DESC, product) = 1
),
spelled AS (
    SELECT n.date, l.location, p.product, n.inventory_curve_id AS i, n.consumption_profile_curve_id AS c
    FROM named n LEFT JOIN locations l USING (l) LEFT JOIN products p USING (p)
),
known AS (
    SELECT i, CASE WHEN count(DISTINCT location) = 1 THEN min(location) END AS location,
           CASE WHEN count(DISTINCT product) = 1 THEN min(product) END AS product,
           CASE WHEN count(DISTINCT c) = 1 THEN min(c) END AS c
    FROM spelled WHERE i IS NOT NULL GROUP BY i
),
menu_days AS (
    SELECT s.date, coalesce(s.location, k.location) AS location, coalesce(s.product, k.product) AS product,
           s.i AS inventory_curve_id, coalesce(s.c, k.c) AS consumption_profile_curve_id
    FROM spelled s LEFT JOIN known k USING (i)
),
numbered AS (SELECT row_number() OVER () AS r, * FROM main.curves),
repeated AS (SELECT * FROM numbered WHERE len(x) = len(y) AND len(x) > len(list_distinct(x)) + len(list_filter(x, lambda v: v IS NULL))),
single AS (
    SELECT r, list(kx ORDER BY place) AS x, list(ky ORDER BY place) AS y
    FROM (SELECT r, kx, ky, min(place) AS place
          FROM (SELECT r, unnest(x) AS kx, unnest(y) AS ky, unnest(range(len(x))) AS place FROM repeated) GROUP BY ALL)
    GROUP BY r
),
curves AS (
    SELECT DISTINCT n.curve_id, n.curve_type, n.week_start, coalesce(s.x, n.x) AS x, coalesce(s.y, n.y) AS y
    FROM numbered n LEFT JOIN single s USING (r)
)
SELECT s.location, s.week_start, s.qos, d.location IS NULL AS rescued
FROM {location_week_scores} s LEFT JOIN delivered d ON d.location = s.location AND d.week_start = s.week_start
