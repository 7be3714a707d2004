-- Every distinct order line joined to its (distinct) header.
WITH h AS (SELECT DISTINCT * FROM order_header),
     d AS (SELECT DISTINCT * FROM order_detail)
SELECT h.order_id, h.truck_id, h.order_ts, d.order_detail_id, d.line_number, d.menu_item_id,
       d.quantity, d.unit_price, d.price, h.order_amount, h.order_tax_amount,
       h.order_discount_amount, h.order_total, h.location_id, h.customer_id
FROM d JOIN h ON d.order_id = h.order_id
