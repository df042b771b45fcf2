-- The newest batch of orders.
SELECT * FROM stg_orders WHERE ingest_date = (SELECT max(ingest_date) FROM stg_orders)
