-- The default dashboard slice: every date and city.
SELECT * FROM @shift_sales@ s
