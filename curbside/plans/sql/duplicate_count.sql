-- Surplus repeated customer ids.
SELECT 'customer_loyalty' AS table_name, 'DUPLICATE_COUNT' AS metric, 'customer_id' AS column_name,
       count(customer_id) - count(DISTINCT customer_id) AS value
FROM customer_loyalty
