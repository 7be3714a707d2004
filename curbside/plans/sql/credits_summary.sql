-- Total credits and active names over the last 7 days.
SELECT coalesce(sum(credits_used), CAST(0 AS DECIMAL(38,4))) AS total_credits,
       count(DISTINCT name) AS active_names
FROM (SELECT DISTINCT * FROM metering_history)
WHERE start_time BETWEEN (SELECT max(start_time) FROM metering_history) - INTERVAL 7 DAY AND (SELECT max(start_time) FROM metering_history)
