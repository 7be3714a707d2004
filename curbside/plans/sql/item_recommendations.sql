WITH bought AS (SELECT DISTINCT h.customer_id, d.menu_item_id FROM order_header h JOIN order_detail d USING (order_id)
                WHERE h.customer_id IS NOT NULL AND d.menu_item_id IS NOT NULL),
buyers AS (SELECT menu_item_id, count(*) AS n FROM bought GROUP BY ALL),
pairs AS (SELECT a.menu_item_id AS item, b.menu_item_id AS other, count(*) AS shared FROM bought a JOIN bought b USING (customer_id)
          WHERE a.menu_item_id <> b.menu_item_id GROUP BY ALL),
alike AS (SELECT item, other, (2000000 * shared + x.n + y.n - shared) // (2 * (x.n + y.n - shared)) AS millionths
            FROM pairs JOIN buyers x ON x.menu_item_id = item JOIN buyers y ON y.menu_item_id = other),
scores AS (SELECT b.customer_id, s.other AS menu_item_id, sum(s.millionths) AS score FROM bought b JOIN alike s ON s.item = b.menu_item_id
           WHERE (b.customer_id, s.other) NOT IN (SELECT (customer_id, menu_item_id) FROM bought) GROUP BY ALL HAVING sum(s.millionths) > 0)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, menu_item_id) AS INT) AS rank, menu_item_id,
       CAST(score / 1000000 AS DECIMAL(38,6)) AS score
FROM scores QUALIFY rank <= 10
