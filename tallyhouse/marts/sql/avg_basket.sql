SELECT count(DISTINCT order_id) AS orders_cnt, coalesce(sum(price), 0)::DECIMAL(22, 2) AS items_gross,
       round((items_gross * 1000)::BIGINT // nullif(orders_cnt, 0) * 0.001, 2)::DECIMAL(22, 2) AS avg_basket
FROM $current_items
JOIN $current_orders USING (order_id)
