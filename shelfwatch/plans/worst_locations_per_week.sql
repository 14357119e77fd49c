-- The ten lowest scores of each week, ties by location.
SELECT week_start, rank::INTEGER AS rank, location, qos FROM (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY qos, location) AS rank
    FROM {location_week_scores} s
) WHERE rank <= 10
