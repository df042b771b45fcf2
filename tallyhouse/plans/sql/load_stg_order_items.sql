SELECT vals[1] AS order_id, vals[2]::INTEGER AS order_item_id, vals[3] AS product_id, vals[4] AS seller_id,
       vals[5]::TIMESTAMP AS shipping_limit_date, vals[6]::DECIMAL(12, 2) AS price,
       vals[7]::DECIMAL(12, 2) AS freight_value, ingest_date
FROM $rows_after_loading
WHERE feed = 'order_items'
