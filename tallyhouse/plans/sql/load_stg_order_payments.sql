SELECT vals[1] AS order_id, vals[2]::INTEGER AS payment_sequential, vals[3] AS payment_type,
       vals[4]::INTEGER AS payment_installments, vals[5]::DECIMAL(12, 2) AS payment_value, ingest_date
FROM $rows_after_loading
WHERE feed = 'payments'
