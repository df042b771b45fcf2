-- The reviews loaded with the newest orders.
SELECT * FROM stg_order_reviews WHERE ingest_date = (SELECT max(ingest_date) FROM stg_orders)
