-- Mean seconds and count per warehouse and query type for groups above ten, last 7 days.
SELECT warehouse_name, query_type, avg(total_elapsed_time) / 1000 AS avg_execution_time_seconds,
       count(*) AS query_count
FROM query_history WHERE start_time BETWEEN (SELECT max(start_time) FROM query_history) - INTERVAL 7 DAY AND (SELECT max(start_time) FROM query_history)
GROUP BY 1, 2 HAVING count(*) > 10 ORDER BY 3 DESC
