-- Total shift sales per city beside its population.
SELECT city, city_population, coalesce(sum(shift_sales), 0) AS total_sales FROM @shift_sales@ s
WHERE city IS NOT NULL AND city_population IS NOT NULL GROUP BY city, city_population
