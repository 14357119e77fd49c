-- Fresh score where there is one, else the latest published score.
SELECT coalesce(s.location, p.location) AS location, coalesce(s.week_start, p.week_start) AS week_start,
       coalesce(s.qos, p.qos) AS qos, CASE WHEN s.qos IS NOT NULL THEN 'recomputed' ELSE 'published' END AS source
FROM {location_week_scores} s FULL JOIN {published_latest_scores} p
  ON s.location = p.location AND s.week_start = p.week_start
