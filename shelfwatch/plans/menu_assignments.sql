-- Distinct weekly assignments of the menu (date dropped, nulls kept as values).
SELECT DISTINCT location, product, inventory_curve_id, consumption_profile_curve_id FROM menu_days
