-- Storage, stage and fail-safe tebibytes for the 30 newest event dates.
WITH e AS (SELECT CAST(ts AS DATE) AS d, count(*) AS n, sum(value) AS v FROM events
           WHERE ts IS NOT NULL GROUP BY 1),
     c AS (SELECT d, n, v, sum(n) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                  AS upto FROM e)
SELECT d AS usage_date, CAST(upto * 1048576 AS DOUBLE) / 1099511627776 AS storage_tb,
       CAST(n * 1024 AS DOUBLE) / 1099511627776 AS stage_tb,
       CAST(CAST(round(v, 0) AS BIGINT) AS DOUBLE) / 1099511627776 AS failsafe_tb
FROM c ORDER BY d DESC LIMIT 30
