-- Credits per hour and name over the last 7 days.
SELECT start_time, name, sum(credits_used) AS credits_used
FROM (SELECT DISTINCT * FROM metering_history)
WHERE start_time BETWEEN (SELECT max(start_time) FROM metering_history) - INTERVAL 7 DAY AND (SELECT max(start_time) FROM metering_history)
GROUP BY 1, 2 ORDER BY 1, 2
