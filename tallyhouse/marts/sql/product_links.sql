-- Every ordered pair of products with the number of orders that hold both.
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
FROM $basket_members AS a
JOIN $basket_members AS b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL
