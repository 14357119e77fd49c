-- Menu rows dated outside the week of the demand curve they name.
SELECT DISTINCT m.location, m.product, m.date, m.consumption_profile_curve_id, c.week_start
FROM menu_days m JOIN curves c ON c.curve_type = 'consumption_profile' AND c.curve_id = m.consumption_profile_curve_id
WHERE m.date IS NOT NULL AND c.week_start IS NOT NULL
  AND (m.date < c.week_start OR m.date > c.week_start + INTERVAL 6 DAY)
