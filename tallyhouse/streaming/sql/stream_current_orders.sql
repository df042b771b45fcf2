SELECT *, min(ingest_date) OVER (PARTITION BY order_id) AS first_ingest_date
FROM stg_orders
QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY order_id)
