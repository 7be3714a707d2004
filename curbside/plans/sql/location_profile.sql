-- Each location with its city's population (digits only, NULL when not a number).
SELECT l.location_id, l.location AS location_name, l.city, p.city_population
FROM locations l LEFT JOIN (
  SELECT city, country,
         max(CASE WHEN regexp_full_match(regexp_replace(city_population, '[,\s]', '', 'g'), '[0-9]+')
                  THEN TRY_CAST(regexp_replace(city_population, '[,\s]', '', 'g') AS BIGINT) END)
           AS city_population
  FROM country GROUP BY city, country) p
ON l.city = p.city AND l.country = p.country
