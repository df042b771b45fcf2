WITH first_rows AS (
    SELECT order_id, order_purchase_ts::DATE AS order_purchase_date, ingest_date AS first_ingest_date
    FROM stg_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_date) = 1
)
SELECT first_rows.*, count(*)::INTEGER AS missed_batches, max(first_ingest_date - ingest_date)::INTEGER AS days_late
FROM first_rows
JOIN (SELECT DISTINCT ingest_date FROM stg_orders)
    ON ingest_date > order_purchase_date AND ingest_date < first_ingest_date
GROUP BY ALL
