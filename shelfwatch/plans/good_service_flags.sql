-- Scores with the good-service flag at 75%.
SELECT location, week_start, qos, qos >= 0.75 AS good FROM {location_week_scores} s
