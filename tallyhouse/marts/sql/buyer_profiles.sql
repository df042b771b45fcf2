-- Recency, frequency and spending of each buyer.
SELECT customer_unique_id, (max(orders.ingest_date) - max(order_purchase_ts)::DATE)::INTEGER AS recency_days,
       count(DISTINCT order_id) AS orders_cnt, coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue
FROM $buyer_orders AS orders
LEFT JOIN $current_items USING (order_id)
GROUP BY customer_unique_id
