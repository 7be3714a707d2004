-- First time each name's monthly credits reach 75, 100 and 110 percent of its quota.
WITH m AS (SELECT DISTINCT * FROM metering_history WHERE name IN ('de_wh', 'dev_wh', 'ds_wh')),
     q AS (SELECT * FROM (VALUES ('de_wh', 100), ('dev_wh', 50), ('ds_wh', 100)) q(name, quota)),
     t AS (SELECT name, start_time, coalesce(sum(credits_used), 0) AS credits FROM m GROUP BY 1, 2),
     r AS (SELECT name, start_time, CAST(date_trunc('month', start_time) AS DATE) AS month,
                  sum(credits) OVER (PARTITION BY name, date_trunc('month', start_time)
                                     ORDER BY start_time ROWS UNBOUNDED PRECEDING) AS running
           FROM t),
     p AS (SELECT * FROM (VALUES (75, 'notify'), (100, 'suspend'), (110, 'suspend_immediate'))
                      p(percent, action))
SELECT r.name, r.month, CAST(p.percent AS INTEGER) AS percent, p.action,
       min(r.start_time) AS reached_at,
       CAST(arg_min(r.running, r.start_time) AS DECIMAL(38,4)) AS running_credits
FROM r JOIN q ON r.name = q.name CROSS JOIN p
WHERE r.running >= q.quota * p.percent / 100.0
GROUP BY 1, 2, 3, 4
