SELECT vals[1] AS seller_id, vals[2] AS seller_zip_code_prefix, vals[3] AS seller_city, vals[4] AS seller_state,
       ingest_date
FROM $rows_after_loading
WHERE feed = 'sellers'
