SELECT round((sum(delivery_seconds) * 1000 // (3600 * count(*)))::BIGINT * 0.001, 2)::DOUBLE AS avg_hours_to_deliver
FROM $delivered_orders
WHERE ingest_date = (SELECT max(ingest_date) FROM stg_orders)
