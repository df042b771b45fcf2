SELECT grouping(purchase_month, customer_state, product_category_name)::INTEGER AS grouping_level,
       purchase_month, customer_state, product_category_name, count(*) AS items_cnt,
       count(DISTINCT order_id) AS orders_cnt, coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue
FROM $current_items
JOIN (SELECT *, date_trunc('month', order_purchase_ts)::DATE AS purchase_month FROM $current_orders) USING (order_id)
LEFT JOIN $newest_customers USING (customer_id)
LEFT JOIN $newest_products USING (product_id)
GROUP BY CUBE (purchase_month, customer_state, product_category_name)
HAVING count(*) > 0
