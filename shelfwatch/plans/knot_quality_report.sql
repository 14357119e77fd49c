-- Curves with missing values, repeated minutes or knots out of order.
SELECT curve_id, curve_type, week_start, knots, missing_values, repeated_minutes, unsorted FROM (
    SELECT DISTINCT curve_id, curve_type, week_start,
           len(x)::INTEGER AS knots,
           len(list_filter(y, lambda v: v IS NULL OR isnan(v)))::INTEGER AS missing_values,
           (len(x) - len(list_distinct(x)))::INTEGER AS repeated_minutes,
           coalesce(len(list_filter(range(2, len(x) + 1), lambda i: x[i] < x[i - 1])) > 0, false) AS unsorted,
           x, y
    FROM curves WHERE x IS NOT NULL AND y IS NOT NULL
) WHERE missing_values > 0 OR repeated_minutes > 0 OR unsorted
