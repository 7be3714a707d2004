WITH costs AS (SELECT menu_item_id, cost_of_goods_usd FROM menu WHERE menu_item_id IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY menu_item_id ORDER BY menu_id) = 1),
lines AS (SELECT d.order_id, d.price, d.quantity * c.cost_of_goods_usd AS cost,
                 CASE WHEN c.menu_item_id IS NULL THEN d.price END AS uncosted
          FROM (SELECT DISTINCT * FROM order_detail) d LEFT JOIN costs c USING (menu_item_id)),
per_order AS (SELECT order_id, sum(price) AS sales, sum(cost) AS cost, sum(uncosted) AS uncosted FROM lines GROUP BY order_id),
sold AS (SELECT CAST(date_trunc('month', h.order_ts) AS DATE) AS month, h.truck_id, t.franchise_id, o.*,
                TRY_CAST(h.order_discount_amount AS DECIMAL(38,4)) AS discount
         FROM (SELECT DISTINCT * FROM order_header) h JOIN per_order o USING (order_id) JOIN truck t USING (truck_id))
SELECT month, truck_id, franchise_id, count(*) AS orders, coalesce(sum(sales), 0) AS sales, coalesce(sum(discount), 0) AS discounts,
       coalesce(sum(cost), 0) AS cost, coalesce(sum(sales), 0) - coalesce(sum(discount), 0) - coalesce(sum(cost), 0) AS profit,
       coalesce(sum(uncosted), 0) AS uncosted_sales
FROM sold GROUP BY month, truck_id, franchise_id
