-- Credits per name and hour of day over the last 7 days; NULL credits count 0.
SELECT name, lpad(CAST(hour(start_time) AS VARCHAR), 2, '0') || ':00' AS hour_display,
       coalesce(sum(credits_used), CAST(0 AS DECIMAL(38,4))) AS credits_used
FROM (SELECT DISTINCT * FROM metering_history)
WHERE start_time BETWEEN (SELECT max(start_time) FROM metering_history) - INTERVAL 7 DAY AND (SELECT max(start_time) FROM metering_history)
GROUP BY 1, 2
