-- The payments loaded with the newest orders.
SELECT * FROM stg_order_payments WHERE ingest_date = (SELECT max(ingest_date) FROM stg_orders)
