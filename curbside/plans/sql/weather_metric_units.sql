-- Each distinct weather row in Celsius and millimetres, four places.
SELECT postal_code, country, date_valid_std, avg_temperature_air_2m_f,
       CAST(round((avg_temperature_air_2m_f - 32) * 5 / 9, 4) AS DECIMAL(35,4))
         AS avg_temperature_celsius,
       tot_precipitation_in,
       CAST(round(tot_precipitation_in * 25.4, 4) AS DECIMAL(35,4))
         AS tot_precipitation_millimeters
FROM (SELECT DISTINCT * FROM history_day)
