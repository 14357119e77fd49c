-- Each location's score next to its score seven days earlier.
WITH s AS (SELECT * FROM {location_week_scores} t)
SELECT a.location, a.week_start, a.qos, b.qos AS previous_qos, a.qos - b.qos AS change
FROM s a JOIN s b ON a.location = b.location AND b.week_start = a.week_start - INTERVAL 7 DAY
