SELECT date_trunc('month', order_purchase_ts)::DATE AS purchase_month, payment_type, count(*) AS payments_cnt,
       count(DISTINCT order_id) AS orders_cnt, coalesce(sum(payment_value), 0)::DECIMAL(22, 2) AS payments_sum,
       payments_sum::DOUBLE / nullif(sum(payments_sum) OVER (PARTITION BY purchase_month), 0) AS value_share,
       avg(payment_installments) AS avg_installments
FROM $current_payments
JOIN $current_orders USING (order_id)
GROUP BY purchase_month, payment_type
