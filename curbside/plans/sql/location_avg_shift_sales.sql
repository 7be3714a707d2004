-- Mean shift sales per Vancouver location.
SELECT location_id, avg(shift_sales) AS avg_shift_sales FROM @shift_sales@ s
WHERE city = 'Vancouver' AND shift_sales IS NOT NULL GROUP BY location_id
