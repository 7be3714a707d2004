-- Total shift sales per shift.
SELECT shift, coalesce(sum(shift_sales), 0) AS total_sales FROM @shift_sales@ s GROUP BY shift
