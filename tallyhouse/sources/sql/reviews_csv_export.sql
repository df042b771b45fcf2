SELECT * FROM stg_order_reviews WHERE ingest_date = DATE '2025-12-03'
