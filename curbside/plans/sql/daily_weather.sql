-- Distinct weather rows of served cities with year-month and country name.
WITH w AS (SELECT DISTINCT postal_code, country, city_name, date_valid_std,
                  avg_temperature_air_2m_f, tot_precipitation_in, max_wind_speed_100m_mph
           FROM history_day)
SELECT w.*, strftime(w.date_valid_std, '%Y-%m') AS yyyy_mm, c.country AS country_desc
FROM w JOIN country c ON w.country = c.iso_country AND w.city_name = c.city
