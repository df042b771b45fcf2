-- Current orders that have a purchase time and a known buyer.
SELECT orders.*, customer_unique_id, date_trunc('month', order_purchase_ts)::DATE AS purchase_month
FROM $current_orders AS orders
JOIN $newest_customers USING (customer_id)
WHERE order_purchase_ts IS NOT NULL AND customer_unique_id IS NOT NULL
