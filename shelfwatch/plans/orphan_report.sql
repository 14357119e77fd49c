-- Curve ids the menu names without a curve, and curves no menu row names.
WITH inv AS (SELECT DISTINCT curve_id FROM curves WHERE curve_type = 'inventory'),
     dem AS (SELECT DISTINCT curve_id FROM curves WHERE curve_type = 'consumption_profile'),
     mi AS (SELECT DISTINCT inventory_curve_id AS curve_id FROM menu_days WHERE inventory_curve_id IS NOT NULL),
     md AS (SELECT DISTINCT consumption_profile_curve_id AS curve_id FROM menu_days WHERE consumption_profile_curve_id IS NOT NULL)
SELECT 'inventory_id_without_curve' AS kind, curve_id FROM (SELECT curve_id FROM mi EXCEPT SELECT curve_id FROM inv)
UNION ALL SELECT 'profile_id_without_curve', curve_id FROM (SELECT curve_id FROM md EXCEPT SELECT curve_id FROM dem)
UNION ALL SELECT 'inventory_curve_without_menu', curve_id FROM (SELECT curve_id FROM inv EXCEPT SELECT curve_id FROM mi)
UNION ALL SELECT 'profile_curve_without_menu', curve_id FROM (SELECT curve_id FROM dem EXCEPT SELECT curve_id FROM md)
