SELECT ingest_date, count(*) AS items_cnt, count(DISTINCT order_id) AS orders_cnt,
       ((200 * items_cnt + orders_cnt) // (2 * orders_cnt) * 0.01)::DECIMAL(12, 2) AS avg_items_per_order
FROM stg_order_items
WHERE ingest_date = DATE '2025-12-03'
GROUP BY ingest_date
