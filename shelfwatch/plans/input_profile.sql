-- Distinct non-null menu locations and distinct non-null curve weeks.
SELECT (SELECT count(DISTINCT location) FROM menu_days) AS n_locations,
       (SELECT count(DISTINCT week_start) FROM curves) AS n_weeks
