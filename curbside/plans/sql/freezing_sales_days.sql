-- Per United States city, dates from 2022 on with sales and a mean at or below 32 F.
SELECT city_name AS city, list_sort(list_distinct(list(date))) AS date_array
FROM @daily_city_metrics@ m
WHERE country_desc = 'United States' AND date >= DATE '2022-01-01'
  AND daily_sales > 0 AND avg_temperature_fahrenheit <= 32
GROUP BY city_name
