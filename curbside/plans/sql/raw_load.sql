-- Rows delivered and loaded per raw table.
SELECT 'country' AS table_name, count(*) AS rows_read, count(*) AS rows_loaded FROM country
UNION ALL SELECT 'franchise', count(*), count(*) FROM franchise
UNION ALL SELECT 'locations', count(*), count(*) FROM locations
UNION ALL SELECT 'menu', count(*), count(*) FROM menu
UNION ALL SELECT 'truck', count(*), count(*) FROM truck
UNION ALL SELECT 'order_header', count(*), count(*) FROM order_header
UNION ALL SELECT 'order_detail', count(*), count(*) FROM order_detail
UNION ALL SELECT 'customer_loyalty', count(*), count(*) FROM customer_loyalty
