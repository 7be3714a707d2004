-- Spend and distinct visited locations per loyalty member version with orders.
WITH h AS (SELECT DISTINCT order_id, customer_id, order_total, location_id FROM order_header
           WHERE customer_id IS NOT NULL),
     l AS (SELECT DISTINCT customer_id, city, country, first_name, last_name, phone_number, e_mail
           FROM customer_loyalty)
SELECT l.customer_id, l.city, l.country, l.first_name, l.last_name, l.phone_number, l.e_mail,
       sum(h.order_total) AS total_sales,
       list_sort(list_distinct(list(h.location_id))) AS visited_location_ids_array
FROM l JOIN h ON l.customer_id = h.customer_id
GROUP BY ALL
