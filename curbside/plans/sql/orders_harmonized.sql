-- Distinct order lines with header, truck, menu, franchise, location and optional member.
WITH h AS (SELECT DISTINCT * FROM order_header),
     d AS (SELECT DISTINCT * FROM order_detail),
     l AS (SELECT DISTINCT * FROM customer_loyalty)
SELECT h.order_id, h.truck_id, h.order_ts, d.order_detail_id, d.line_number,
       m.truck_brand_name, m.menu_type, t.primary_city, t.region, t.country,
       t.franchise_flag, t.franchise_id,
       f.first_name AS franchisee_first_name, f.last_name AS franchisee_last_name,
       loc.location_id, l.customer_id, l.first_name, l.last_name, l.e_mail, l.phone_number,
       l.children_count, l.gender, l.marital_status,
       d.menu_item_id, m.menu_item_name, d.quantity, d.unit_price, d.price,
       h.order_amount, h.order_tax_amount, h.order_discount_amount, h.order_total
FROM d
JOIN h ON d.order_id = h.order_id
JOIN truck t ON h.truck_id = t.truck_id
JOIN menu m ON d.menu_item_id = m.menu_item_id
JOIN franchise f ON t.franchise_id = f.franchise_id
JOIN locations loc ON h.location_id = CAST(loc.location_id AS DOUBLE)
LEFT JOIN l ON h.customer_id = l.customer_id
