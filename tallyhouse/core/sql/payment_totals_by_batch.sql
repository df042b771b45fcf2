-- Payment totals per order for every load date.
SELECT ingest_date, order_id, sum(paid)::DECIMAL(22, 2) AS payments_sum,
       first(payment_type ORDER BY paid DESC, payment_type) FILTER (payment_type IS NOT NULL) AS main_payment_type,
       max(installments) AS max_installments
FROM (
    SELECT ingest_date, order_id, payment_type, coalesce(sum(payment_value), 0) AS paid,
           max(payment_installments) AS installments
    FROM stg_order_payments
    GROUP BY ALL
)
GROUP BY ALL
