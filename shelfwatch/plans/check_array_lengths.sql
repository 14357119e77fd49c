-- Curves whose minute and value arrays differ in length, a null array counting 0.
SELECT DISTINCT curve_id, curve_type, week_start,
       coalesce(len(x), 0)::INTEGER AS x_size, coalesce(len(y), 0)::INTEGER AS y_size
FROM curves WHERE coalesce(len(x), 0) <> coalesce(len(y), 0)
