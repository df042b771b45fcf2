SELECT vals[1] AS product_category_name, vals[2] AS product_category_name_english, ingest_date
FROM $rows_after_loading
WHERE feed = 'category_translation'
