-- Mean shift sales per city.
SELECT city, avg(shift_sales) AS avg_shift_sales FROM @shift_sales@ s GROUP BY city
ORDER BY avg_shift_sales, city
