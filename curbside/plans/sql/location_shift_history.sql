-- The shift rows of location 1135, or of the lowest location id if it has none, newest first, PM before AM.
SELECT date, shift, shift_sales, location_id, city FROM @shift_sales@ s
WHERE location_id = (SELECT coalesce(max(location_id) FILTER (location_id = 1135), min(location_id)) FROM @shift_sales@ m)
ORDER BY date DESC, shift DESC
