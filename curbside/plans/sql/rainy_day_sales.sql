-- Hamburg's days of 2022 with rounded mean rain above a quarter inch.
SELECT date, daily_sales, weather_rows, avg_temperature_fahrenheit, avg_temperature_celsius,
       avg_precipitation_inches, avg_precipitation_millimeters, max_wind_speed_100m_mph
FROM @daily_city_metrics@ m
WHERE country_desc = 'Germany' AND city_name = 'Hamburg'
  AND date >= DATE '2022-01-01' AND date < DATE '2023-01-01'
  AND avg_precipitation_inches > 0.25
ORDER BY date DESC
