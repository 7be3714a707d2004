-- Sales per location, date and shift, plus NULL rows for the 7 days after the last date.
WITH h AS (SELECT DISTINCT order_id, location_id, CAST(order_ts AS DATE) AS date,
                  CASE WHEN shift_start_time < '12:00:00' THEN 'AM' ELSE 'PM' END AS shift,
                  order_total
           FROM order_header WHERE location_id IS NOT NULL),
     pop AS (SELECT city, country,
                    max(CASE WHEN regexp_full_match(regexp_replace(city_population, '[,\s]', '', 'g'),
                                                    '[0-9]+')
                             THEN TRY_CAST(regexp_replace(city_population, '[,\s]', '', 'g') AS BIGINT)
                        END) AS city_population
             FROM country GROUP BY city, country),
     prof AS (SELECT l.location_id, l.location AS location_name, l.city, p.city_population
              FROM locations l LEFT JOIN pop p ON l.city = p.city AND l.country = p.country),
     hist AS (SELECT p.location_id, h.date, h.shift, CAST(sum(h.order_total) AS DOUBLE) AS shift_sales
              FROM h JOIN prof p ON h.location_id = CAST(p.location_id AS DOUBLE)
              GROUP BY p.location_id, h.date, h.shift),
     lastday AS (SELECT max(date) AS d FROM hist),
     fut AS (SELECT k.location_id, CAST(lastday.d + to_days(CAST(g.i AS INTEGER)) AS DATE) AS date,
                    s.shift, CAST(NULL AS DOUBLE) AS shift_sales
             FROM (SELECT DISTINCT location_id FROM hist) k, lastday, range(1, 8) g(i),
                  (VALUES ('AM'), ('PM')) s(shift))
SELECT p.location_id, p.location_name, p.city, p.city_population, r.date, r.shift, r.shift_sales
FROM (SELECT * FROM hist UNION ALL SELECT * FROM fut) r JOIN prof p ON r.location_id = p.location_id
