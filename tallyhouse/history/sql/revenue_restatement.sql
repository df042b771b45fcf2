WITH states AS (
    SELECT date_trunc('month', order_purchase_ts)::DATE AS purchase_month, items_gross,
           ingest_date = (SELECT max(ingest_date) FROM stg_orders WHERE ingest_date <= DATE '2025-11-15') AS is_then,
           ingest_date = (SELECT max(ingest_date) FROM stg_orders) AS is_now
    FROM stg_orders LEFT JOIN $item_totals_by_batch USING (ingest_date, order_id)
)
SELECT purchase_month, count(*) FILTER (is_then) AS orders_then, count(*) FILTER (is_now) AS orders_now,
       coalesce(sum(items_gross) FILTER (is_then), 0)::DECIMAL(22, 2) AS revenue_then,
       coalesce(sum(items_gross) FILTER (is_now), 0)::DECIMAL(22, 2) AS revenue_now,
       (revenue_now - revenue_then)::DECIMAL(22, 2) AS revenue_change
FROM states
WHERE is_then OR is_now
GROUP BY purchase_month
