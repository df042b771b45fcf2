-- The catalogue's own newest batch.
SELECT * FROM stg_products WHERE ingest_date = (SELECT max(ingest_date) FROM stg_products)
