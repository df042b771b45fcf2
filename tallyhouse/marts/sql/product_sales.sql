-- Units and revenue of each product in the newest items.
SELECT product_id, count(*) AS items_cnt, coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue
FROM $newest_items
WHERE product_id IS NOT NULL
GROUP BY product_id
