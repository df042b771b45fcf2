-- The items' own newest batch.
SELECT * FROM stg_order_items WHERE ingest_date = (SELECT max(ingest_date) FROM stg_order_items)
