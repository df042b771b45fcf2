SELECT vals[1] AS product_id, vals[2] AS product_category_name, vals[3]::INTEGER AS product_name_lenght,
       vals[4]::INTEGER AS product_description_lenght, vals[5]::INTEGER AS product_photos_qty,
       vals[6]::INTEGER AS product_weight_g, vals[7]::INTEGER AS product_length_cm,
       vals[8]::INTEGER AS product_height_cm, vals[9]::INTEGER AS product_width_cm, ingest_date
FROM $rows_after_loading
WHERE feed = 'products'
