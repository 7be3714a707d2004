-- Up to 100 newest quality-service usage rows of the last 3 days.
SELECT start_time, end_time, name, credits_used
FROM (SELECT DISTINCT * FROM metering_history)
WHERE name = 'quality_monitoring' AND start_time BETWEEN CAST(now() AS TIMESTAMP) - INTERVAL 3 DAY AND CAST(now() AS TIMESTAMP)
ORDER BY start_time DESC, credits_used DESC NULLS LAST LIMIT 100
