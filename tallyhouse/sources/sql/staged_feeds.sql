-- Each feed with a staging table: the table's names, its number of key fields and its columns.
SELECT feed, table_name, label, key_size,
       list(column_name ORDER BY ordinal_position) AS names,
       list(data_type ORDER BY ordinal_position) AS kinds
FROM (VALUES
    ('orders', 'stg_orders', 'orders', 1),
    ('order_items', 'stg_order_items', 'order_items', 2),
    ('payments', 'stg_order_payments', 'order_payments', 2),
    ('customers', 'stg_customers', 'customers', 1),
    ('products', 'stg_products', 'products', 1),
    ('sellers', 'stg_sellers', 'sellers', 1),
    ('reviews', 'stg_order_reviews', 'reviews', 2),
    ('category_translation', 'stg_category_translation', 'product_category_name_translation', 1)
) AS feeds (feed, table_name, label, key_size)
JOIN information_schema.columns USING (table_name)
WHERE column_name <> 'ingest_date'
GROUP BY ALL
