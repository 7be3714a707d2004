-- Mean temperature per day of February 2022 in Hamburg, newest first.
SELECT country_desc, city_name, date_valid_std,
       avg(CAST(avg_temperature_air_2m_f AS DOUBLE)) AS avg_temperature_air_2m_f
FROM @daily_weather@ w
WHERE country_desc = 'Germany' AND city_name = 'Hamburg'
  AND date_valid_std >= DATE '2022-02-01' AND date_valid_std < DATE '2022-03-01'
GROUP BY 1, 2, 3 ORDER BY date_valid_std DESC
