-- The product dimension without its load time.
SELECT row_number() OVER (ORDER BY product_id) AS product_sk, * RENAME (ingest_date AS src_ingest_date)
FROM $newest_products
