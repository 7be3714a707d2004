-- Total shift sales per date; dates with only placeholders show 0.
SELECT date, coalesce(sum(shift_sales), 0) AS total_sales FROM @shift_sales@ s GROUP BY date
