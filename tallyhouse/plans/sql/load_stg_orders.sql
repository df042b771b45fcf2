SELECT vals[1] AS order_id, vals[2] AS customer_id, vals[3] AS order_status,
       vals[4]::TIMESTAMP AS order_purchase_ts, vals[5]::TIMESTAMP AS order_approved_at,
       vals[6]::TIMESTAMP AS order_delivered_carrier_date, vals[7]::TIMESTAMP AS order_delivered_customer_date,
       vals[8]::DATE AS order_estimated_delivery_date, ingest_date
FROM $rows_after_loading
WHERE feed = 'orders'
