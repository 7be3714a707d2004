WITH logins AS (SELECT DISTINCT * REPLACE (lower(user_name) AS user_name) FROM (SELECT DISTINCT * FROM login_history) WHERE user_name IS NOT NULL),
good AS (SELECT * FROM logins WHERE is_success = 'YES'),
told AS (SELECT g.event_id, g.user_name, g.event_timestamp, g.client_ip, g.reported_client_type,
                (SELECT count(*) FROM logins f WHERE f.user_name = g.user_name AND f.is_success IS DISTINCT FROM 'YES'
                   AND (f.event_timestamp, f.event_id) < (g.event_timestamp, g.event_id)) AS failed_before,
                CASE WHEN g.client_ip IS NOT NULL THEN
                  row_number() OVER (PARTITION BY g.user_name, g.client_ip ORDER BY g.event_timestamp, g.event_id) = 1 END AS new_address
         FROM good g),
ran AS (SELECT lower(q.user_name) AS user_name, q.execution_status,
               (SELECT max((g.event_timestamp, g.event_id)) FROM good g
                WHERE g.user_name = lower(q.user_name) AND g.event_timestamp <= q.start_time) AS login
        FROM query_history q WHERE q.user_name IS NOT NULL),
counted AS (SELECT user_name, login[2] AS event_id, count(*) AS queries,
                   count(*) FILTER (execution_status IS DISTINCT FROM 'SUCCESS') AS failed_queries FROM ran GROUP BY ALL)
SELECT t.event_id, coalesce(t.user_name, c.user_name) AS user_name, t.event_timestamp, t.client_ip, t.reported_client_type,
       t.failed_before - coalesce(lag(t.failed_before) OVER (PARTITION BY t.user_name ORDER BY t.event_timestamp, t.event_id), 0) AS failed_attempts,
       t.new_address, coalesce(c.queries, 0) AS queries, coalesce(c.failed_queries, 0) AS failed_queries
FROM told t FULL JOIN counted c ON t.user_name = c.user_name AND t.event_id = c.event_id
