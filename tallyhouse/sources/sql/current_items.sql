-- The items loaded with the newest orders.
SELECT * FROM stg_order_items WHERE ingest_date = (SELECT max(ingest_date) FROM stg_orders)
