-- Latest published row per (location, week); greatest score among rows written at the same time.
SELECT location, week_start, qos, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY location, week_start ORDER BY written_at DESC, qos DESC) AS r
    FROM published_scores
) WHERE r = 1
