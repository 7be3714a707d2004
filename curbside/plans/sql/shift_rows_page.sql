-- Rows 2 to 1001 of the shift table in (location_id, date, shift) order.
SELECT * FROM @shift_sales@ s ORDER BY location_id, date, shift LIMIT 1000 OFFSET 1
