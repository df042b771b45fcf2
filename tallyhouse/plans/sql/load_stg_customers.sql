SELECT vals[1] AS customer_id, vals[2] AS customer_unique_id, vals[3] AS customer_zip_code_prefix,
       vals[4] AS customer_city, vals[5] AS customer_state, ingest_date
FROM $rows_after_loading
WHERE feed = 'customers'
