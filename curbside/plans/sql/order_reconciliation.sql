-- Order headers against their lines and their own totals.
WITH d AS (SELECT order_id, sum(price) AS lines_amount FROM (SELECT DISTINCT * FROM order_detail)
           GROUP BY order_id),
     h AS (SELECT order_id, order_amount, order_total,
                  order_amount + coalesce(TRY_CAST(order_tax_amount AS DECIMAL(38,4)), 0)
                  - coalesce(TRY_CAST(order_discount_amount AS DECIMAL(38,4)), 0) AS expected_total
           FROM (SELECT DISTINCT * FROM order_header))
SELECT coalesce(d.order_id, h.order_id) AS order_id, lines_amount, order_amount, expected_total, order_total,
       CASE WHEN h.order_id IS NULL THEN 'missing_header'
            WHEN d.order_id IS NULL THEN 'missing_lines'
            WHEN lines_amount IS DISTINCT FROM order_amount THEN 'amount_differs'
            WHEN expected_total IS DISTINCT FROM order_total THEN 'total_differs'
            ELSE 'ok' END AS status
FROM d FULL JOIN h ON d.order_id = h.order_id
