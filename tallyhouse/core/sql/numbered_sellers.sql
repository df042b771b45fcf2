-- The seller dimension without its load time.
SELECT row_number() OVER (ORDER BY seller_id) AS seller_sk, * RENAME (ingest_date AS src_ingest_date)
FROM $newest_sellers
