-- Menu items bought in one order, with support, confidence and lift.
WITH i AS (SELECT DISTINCT order_id, menu_item_id FROM order_detail WHERE menu_item_id IS NOT NULL),
     t AS (SELECT count(DISTINCT order_id) AS n FROM i),
     c AS (SELECT menu_item_id, count(*) AS n FROM i GROUP BY menu_item_id),
     p AS (SELECT a.menu_item_id AS item_a, b.menu_item_id AS item_b, count(*) AS baskets
           FROM i a JOIN i b ON a.order_id = b.order_id AND a.menu_item_id < b.menu_item_id
           GROUP BY ALL)
SELECT item_a, item_b, baskets, baskets / t.n AS support, baskets / a.n AS confidence_a_to_b,
       baskets / b.n AS confidence_b_to_a, baskets / a.n / (b.n / t.n) AS lift
FROM p JOIN c a ON item_a = a.menu_item_id JOIN c b ON item_b = b.menu_item_id, t
