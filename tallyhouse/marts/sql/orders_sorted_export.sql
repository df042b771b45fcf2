SELECT row_number() OVER (ORDER BY order_purchase_ts DESC NULLS FIRST, order_id, ingest_date) AS sort_position,
       order_id, order_status, order_purchase_ts, ingest_date
FROM stg_orders
