-- Sales beside weather per served city and day with weather; means rounded half up.
WITH dw AS (SELECT date_valid_std AS date, city_name, country_desc, avg_temperature_air_2m_f,
                   tot_precipitation_in, max_wind_speed_100m_mph, CAST(round((avg_temperature_air_2m_f - 32) * 5 / 9, 4) AS DECIMAL(35,4)) AS c4, CAST(round(tot_precipitation_in * 25.4, 4) AS DECIMAL(35,4)) AS mm4
            FROM @daily_weather@ x),
     w AS (SELECT date, city_name, country_desc, count(*) AS weather_rows,
                  CASE WHEN count(avg_temperature_air_2m_f) = 0 THEN NULL ELSE CAST(CAST(sign(sum(avg_temperature_air_2m_f)) * ((200 * abs(CAST(sum(avg_temperature_air_2m_f) * 10 AS HUGEINT)) + 10 * count(avg_temperature_air_2m_f)) // (20 * count(avg_temperature_air_2m_f))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_temperature_fahrenheit,
                  CASE WHEN count(c4) = 0 THEN NULL ELSE CAST(CAST(sign(sum(c4)) * ((200 * abs(CAST(sum(c4) * 10000 AS HUGEINT)) + 10000 * count(c4)) // (20000 * count(c4))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_temperature_celsius,
                  CASE WHEN count(tot_precipitation_in) = 0 THEN NULL ELSE CAST(CAST(sign(sum(tot_precipitation_in)) * ((200 * abs(CAST(sum(tot_precipitation_in) * 100 AS HUGEINT)) + 100 * count(tot_precipitation_in)) // (200 * count(tot_precipitation_in))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_precipitation_inches,
                  CASE WHEN count(mm4) = 0 THEN NULL ELSE CAST(CAST(sign(sum(mm4)) * ((200 * abs(CAST(sum(mm4) * 10000 AS HUGEINT)) + 10000 * count(mm4)) // (20000 * count(mm4))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_precipitation_millimeters,
                  max(max_wind_speed_100m_mph) AS max_wind_speed_100m_mph
           FROM dw GROUP BY 1, 2, 3),
     s AS (SELECT date, primary_city, country, sum(price) AS daily_sales
           FROM @orders_analytics@ o GROUP BY 1, 2, 3)
SELECT w.date, w.city_name, w.country_desc,
       coalesce(s.daily_sales, CAST(0 AS DECIMAL(38,4))) AS daily_sales, w.weather_rows,
       w.avg_temperature_fahrenheit, w.avg_temperature_celsius, w.avg_precipitation_inches,
       w.avg_precipitation_millimeters, w.max_wind_speed_100m_mph
FROM w LEFT JOIN s ON w.date = s.date AND w.city_name = s.primary_city
                  AND w.country_desc = s.country
