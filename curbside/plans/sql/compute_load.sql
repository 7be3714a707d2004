WITH parts AS (
  SELECT q.warehouse_name AS name, u.h AS hour, greatest(q.start_time, u.h) AS a, least(q.end_time, u.h + INTERVAL 1 HOUR) AS b
  FROM query_history q, unnest(generate_series(date_trunc('hour', q.start_time),
    date_trunc('hour', q.end_time - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) u(h)
  WHERE q.warehouse_name IS NOT NULL AND q.end_time > q.start_time),
at_starts AS (SELECT p.name, p.hour, (SELECT count(*) FROM parts o WHERE o.name = p.name AND o.hour = p.hour AND o.a <= p.a AND o.b > p.a) AS n
              FROM parts p),
peaks AS (SELECT name, hour, max(n) AS peak FROM at_starts GROUP BY ALL),
ahead AS (SELECT *, max(b) OVER (PARTITION BY name, hour ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM parts),
busy AS (SELECT name, hour, sum(greatest(0, epoch_us(b) - epoch_us(greatest(a, coalesce(reach, a))))) / 1e6 AS seconds FROM ahead GROUP BY ALL),
credits AS (SELECT name, date_trunc('hour', start_time) AS hour, sum(credits_used) AS used
            FROM (SELECT DISTINCT * FROM metering_history) WHERE name IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL)
SELECT name, hour, coalesce(peak, 0) AS peak_queries, CAST(coalesce(seconds, 0) AS DOUBLE) AS busy_seconds, coalesce(used, 0) AS credits_used
FROM peaks JOIN busy USING (name, hour) FULL JOIN credits USING (name, hour)
