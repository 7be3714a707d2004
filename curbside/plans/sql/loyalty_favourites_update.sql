-- Loyalty rows with the brand each customer spent most on; other customers follow with that alone.
WITH b AS (SELECT DISTINCT menu_type_id, truck_brand_name FROM menu),
     s AS (SELECT h.customer_id, b.truck_brand_name AS brand, sum(h.order_total) AS total
           FROM (SELECT DISTINCT * FROM order_header) h
           JOIN truck t ON h.truck_id = t.truck_id JOIN b ON t.menu_type_id = b.menu_type_id
           WHERE h.customer_id IS NOT NULL GROUP BY ALL),
     f AS (SELECT customer_id, brand FROM s
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY total DESC, brand) = 1)
SELECT l.* REPLACE (coalesce(f.brand, l.favourite_brand) AS favourite_brand)
FROM customer_loyalty l LEFT JOIN f ON l.customer_id = f.customer_id
UNION ALL BY NAME
SELECT customer_id, brand AS favourite_brand FROM f
WHERE customer_id NOT IN (SELECT customer_id FROM customer_loyalty)
