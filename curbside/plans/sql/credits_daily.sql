-- Credits per day from the first to the last used day of the last 7 days, 0 on empty days.
WITH m AS (SELECT * FROM (SELECT DISTINCT * FROM metering_history)
           WHERE start_time BETWEEN (SELECT max(start_time) FROM metering_history) - INTERVAL 7 DAY AND (SELECT max(start_time) FROM metering_history)),
     d AS (SELECT CAST(start_time AS DATE) AS day,
                  coalesce(sum(credits_used), CAST(0 AS DECIMAL(38,4))) AS c
           FROM m GROUP BY 1),
     s AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
           FROM d HAVING count(*) > 0)
SELECT s.day, CAST(coalesce(d.c, 0) AS DECIMAL(38,4)) AS credits_used
FROM s LEFT JOIN d ON s.day = d.day ORDER BY s.day
