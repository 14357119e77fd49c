-- Every stored score.
SELECT location, week_start, qos FROM published_scores
