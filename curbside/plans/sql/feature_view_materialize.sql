-- Distinct orders and sales per truck and day, known from the next midnight.
SELECT truck_id, CAST(CAST(order_ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS feature_ts,
       count(DISTINCT order_id) AS daily_order_count, sum(order_total) AS daily_sales
FROM (SELECT DISTINCT order_id, truck_id, order_ts, order_total FROM order_header)
GROUP BY truck_id, CAST(order_ts AS DATE)
