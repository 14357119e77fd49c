-- Per week: locations scored, mean, least and greatest score, share at or above 75%.
SELECT week_start, count(*) AS locations, avg(qos) AS mean_qos, min(qos) AS min_qos, max(qos) AS max_qos,
       avg(CASE WHEN qos >= 0.75 THEN 1.0 ELSE 0.0 END) AS good_share
FROM {location_week_scores} s GROUP BY week_start
