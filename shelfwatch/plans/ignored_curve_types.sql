-- Curve types other than the two the scoring job reads, with their row counts.
SELECT curve_type, count(*) AS curves FROM curves
WHERE curve_type NOT IN ('inventory', 'consumption_profile')
GROUP BY curve_type
