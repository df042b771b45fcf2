WITH popularity AS (SELECT product_id, count(*) AS cnt FROM $basket_members GROUP BY product_id)
SELECT product_a, product_b, orders_both, a.cnt AS orders_a, b.cnt AS orders_b,
       orders_both * (SELECT count(DISTINCT order_id) FROM $basket_members) / (a.cnt * b.cnt) AS lift
FROM $product_links
JOIN popularity AS a ON a.product_id = product_a
JOIN popularity AS b ON b.product_id = product_b
WHERE product_a < product_b AND orders_both >= 2
