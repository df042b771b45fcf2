WITH items AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS due FROM $current_items GROUP BY ALL
), payments AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM $current_payments GROUP BY ALL
)
SELECT order_id,
       CASE WHEN due IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payments'
            WHEN paid > due THEN 'overpaid' ELSE 'underpaid' END AS finding,
       coalesce(due, 0)::DECIMAL(22, 2) AS amount_due, coalesce(paid, 0)::DECIMAL(22, 2) AS amount_paid,
       (amount_paid - amount_due)::DECIMAL(22, 2) AS difference,
       order_id IN (SELECT order_id FROM $current_orders) AS has_order
FROM items
FULL JOIN payments USING (order_id)
WHERE due IS DISTINCT FROM paid
