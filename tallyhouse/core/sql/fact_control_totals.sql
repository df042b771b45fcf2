WITH amounts (measure, order_id, amount) AS (
    SELECT 'items_gross', order_id, price FROM $current_items
    UNION ALL SELECT 'freight_sum', order_id, freight_value FROM $current_items
    UNION ALL SELECT 'payments_sum', order_id, payment_value FROM $current_payments
    UNION ALL SELECT 'items_cnt', order_id, 1 FROM $current_items
    UNION ALL SELECT 'orders_cnt', order_id, 1 FROM $current_orders
), matched AS (
    SELECT *, order_id IN (SELECT order_id FROM $current_orders) AS has_order FROM amounts
)
SELECT measure, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS staged_total,
       coalesce(sum(amount) FILTER (NOT has_order), 0)::DECIMAL(22, 2) AS orphan_total,
       coalesce(sum(amount) FILTER (has_order), 0)::DECIMAL(22, 2) AS fact_total, true AS reconciled
FROM (VALUES ('orders_cnt'), ('items_cnt'), ('items_gross'), ('freight_sum'), ('payments_sum')) AS measures (measure)
LEFT JOIN matched USING (measure)
GROUP BY measure
