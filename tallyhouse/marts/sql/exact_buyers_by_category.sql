-- The true numbers behind the buyer estimates.
SELECT product_category_name, purchase_month, count(*) AS items_cnt, count(DISTINCT customer_unique_id) AS buyers
FROM $current_items
JOIN $buyer_orders USING (order_id)
LEFT JOIN $newest_products USING (product_id)
GROUP BY product_category_name, ROLLUP (purchase_month)
