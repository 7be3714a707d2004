-- The enriched order lines with the order date in front.
SELECT CAST(o.order_ts AS DATE) AS date, o.* FROM @orders_harmonized@ o
