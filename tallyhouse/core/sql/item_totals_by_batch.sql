-- Item totals per order for every load date.
SELECT ingest_date, order_id, count(*) AS items_cnt, coalesce(sum(price), 0)::DECIMAL(22, 2) AS items_gross,
       coalesce(sum(freight_value), 0)::DECIMAL(22, 2) AS freight_sum
FROM stg_order_items
GROUP BY ALL
