-- Count, mean, sample stddev, min and max of each numeric order_detail column.
SELECT 'order_detail_id' AS column_name, count(order_detail_id) AS count, avg(CAST(order_detail_id AS DOUBLE)) AS mean,
       stddev_samp(CAST(order_detail_id AS DOUBLE)) AS stddev, min(CAST(order_detail_id AS DOUBLE)) AS min,
       max(CAST(order_detail_id AS DOUBLE)) AS max FROM order_detail
UNION ALL
SELECT 'order_id' AS column_name, count(order_id) AS count, avg(CAST(order_id AS DOUBLE)) AS mean,
       stddev_samp(CAST(order_id AS DOUBLE)) AS stddev, min(CAST(order_id AS DOUBLE)) AS min,
       max(CAST(order_id AS DOUBLE)) AS max FROM order_detail
UNION ALL
SELECT 'menu_item_id' AS column_name, count(menu_item_id) AS count, avg(CAST(menu_item_id AS DOUBLE)) AS mean,
       stddev_samp(CAST(menu_item_id AS DOUBLE)) AS stddev, min(CAST(menu_item_id AS DOUBLE)) AS min,
       max(CAST(menu_item_id AS DOUBLE)) AS max FROM order_detail
UNION ALL
SELECT 'line_number' AS column_name, count(line_number) AS count, avg(CAST(line_number AS DOUBLE)) AS mean,
       stddev_samp(CAST(line_number AS DOUBLE)) AS stddev, min(CAST(line_number AS DOUBLE)) AS min,
       max(CAST(line_number AS DOUBLE)) AS max FROM order_detail
UNION ALL
SELECT 'quantity' AS column_name, count(quantity) AS count, avg(CAST(quantity AS DOUBLE)) AS mean,
       stddev_samp(CAST(quantity AS DOUBLE)) AS stddev, min(CAST(quantity AS DOUBLE)) AS min,
       max(CAST(quantity AS DOUBLE)) AS max FROM order_detail
UNION ALL
SELECT 'unit_price' AS column_name, count(unit_price) AS count, avg(CAST(unit_price AS DOUBLE)) AS mean,
       stddev_samp(CAST(unit_price AS DOUBLE)) AS stddev, min(CAST(unit_price AS DOUBLE)) AS min,
       max(CAST(unit_price AS DOUBLE)) AS max FROM order_detail
UNION ALL
SELECT 'price' AS column_name, count(price) AS count, avg(CAST(price AS DOUBLE)) AS mean,
       stddev_samp(CAST(price AS DOUBLE)) AS stddev, min(CAST(price AS DOUBLE)) AS min,
       max(CAST(price AS DOUBLE)) AS max FROM order_detail
