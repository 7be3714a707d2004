-- The ten cities with the highest total shift sales.
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, city) AS INTEGER) AS rank, city, total_sales
FROM (SELECT city, coalesce(sum(shift_sales), 0) AS total_sales FROM @shift_sales@ s
      WHERE city IS NOT NULL GROUP BY city)
ORDER BY total_sales DESC, city LIMIT 10
