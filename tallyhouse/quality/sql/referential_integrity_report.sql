WITH refs (child_table, parent_table, ingest_date, key) AS (
    SELECT 'stg_order_items', 'stg_orders', ingest_date, order_id FROM stg_order_items
    UNION ALL SELECT 'stg_order_payments', 'stg_orders', ingest_date, order_id FROM stg_order_payments
    UNION ALL SELECT 'stg_order_reviews', 'stg_orders', ingest_date, order_id FROM stg_order_reviews
    UNION ALL SELECT 'stg_order_items', 'stg_products', ingest_date, product_id FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'stg_sellers', ingest_date, seller_id FROM stg_order_items
    UNION ALL SELECT 'stg_orders', 'stg_customers', ingest_date, customer_id FROM stg_orders
    UNION ALL SELECT 'stg_products', 'stg_category_translation', ingest_date, product_category_name FROM stg_products
), parents AS (
    SELECT table_name AS parent_table, ingest_date, vals[1] AS key, true AS listed
    FROM $staged_rows JOIN $staged_feeds USING (feed)
)
SELECT child_table, parent_table, ingest_date, count(*) AS child_rows, count(*) - count(key) AS null_refs,
       count(key) FILTER (listed IS NULL) AS orphan_rows, count(DISTINCT key) FILTER (listed IS NULL) AS orphan_keys,
       present IS NULL AS parent_batch_missing
FROM refs
LEFT JOIN parents USING (parent_table, ingest_date, key)
LEFT JOIN (SELECT DISTINCT parent_table, ingest_date, true AS present FROM parents) USING (parent_table, ingest_date)
GROUP BY ALL
