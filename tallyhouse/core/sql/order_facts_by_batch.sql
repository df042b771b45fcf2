-- The order fact of every load date.
SELECT ingest_date, order_id, customer_id, order_purchase_ts::DATE AS order_purchase_date, order_status,
       coalesce(items_cnt, 0)::INTEGER AS items_cnt, coalesce(items_gross, 0)::DECIMAL(12, 2) AS items_gross,
       coalesce(freight_sum, 0)::DECIMAL(12, 2) AS freight_sum,
       coalesce(payments_sum, 0)::DECIMAL(12, 2) AS payments_sum, main_payment_type, max_installments
FROM stg_orders
LEFT JOIN $item_totals_by_batch USING (ingest_date, order_id)
LEFT JOIN $payment_totals_by_batch USING (ingest_date, order_id)
