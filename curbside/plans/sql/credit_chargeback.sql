-- Each metering row's credits, shared among users by the time their queries ran inside its window.
WITH m AS (SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM metering_history)),
     u AS (SELECT m.id, q.user_name, sum(epoch_us(least(m.end_time, q.end_time))
                                         - epoch_us(greatest(m.start_time, q.start_time))) AS used
           FROM m JOIN query_history q ON m.name = q.warehouse_name
                AND greatest(m.start_time, q.start_time) < least(m.end_time, q.end_time)
           GROUP BY ALL),
     t AS (SELECT id, sum(used) AS total FROM u GROUP BY id)
SELECT CAST(date_trunc('month', m.start_time) AS DATE) AS month, m.name, u.user_name,
       sum(CAST(coalesce(m.credits_used, 0) AS DOUBLE) * coalesce(u.used / t.total, 1)) AS credits
FROM m LEFT JOIN u ON m.id = u.id LEFT JOIN t ON m.id = t.id
GROUP BY ALL
