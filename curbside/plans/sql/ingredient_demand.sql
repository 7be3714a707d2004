-- Units sold of each item, counted once for each of its ingredients, per week and city.
WITH g AS (SELECT DISTINCT menu_item_id, unnest(from_json(
               json_extract(menu_item_health_metrics_obj, '$.menu_item_health_metrics[*].ingredients[*]'),
               '["VARCHAR"]')) AS ingredient
           FROM menu)
SELECT CAST(date_trunc('week', h.order_ts) AS DATE) AS week, t.country, t.primary_city AS city,
       g.ingredient, CAST(sum(d.quantity) AS BIGINT) AS portions
FROM (SELECT DISTINCT * FROM order_detail) d
JOIN (SELECT DISTINCT * FROM order_header) h ON d.order_id = h.order_id
JOIN truck t ON h.truck_id = t.truck_id
JOIN g ON d.menu_item_id = g.menu_item_id
GROUP BY ALL
