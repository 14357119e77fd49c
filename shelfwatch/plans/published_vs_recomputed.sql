-- Latest published score against the fresh score, for keys in both.
SELECT p.location, p.week_start, p.qos AS published_qos, s.qos AS recomputed_qos, s.qos - p.qos AS change
FROM {published_latest_scores} p JOIN {location_week_scores} s USING (location, week_start)
