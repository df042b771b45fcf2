-- The rows of all staging tables, each with its values printed in column order.
SELECT 'orders' AS feed, ingest_date, list_value(UNPACK(COLUMNS(* EXCLUDE ingest_date)::VARCHAR)) AS vals
FROM stg_orders
UNION ALL SELECT 'order_items', ingest_date, list_value(UNPACK(COLUMNS(* EXCLUDE ingest_date)::VARCHAR))
FROM stg_order_items
UNION ALL SELECT 'payments', ingest_date, list_value(UNPACK(COLUMNS(* EXCLUDE ingest_date)::VARCHAR))
FROM stg_order_payments
UNION ALL SELECT 'customers', ingest_date, list_value(UNPACK(COLUMNS(* EXCLUDE ingest_date)::VARCHAR))
FROM stg_customers
UNION ALL SELECT 'products', ingest_date, list_value(UNPACK(COLUMNS(* EXCLUDE ingest_date)::VARCHAR))
FROM stg_products
UNION ALL SELECT 'sellers', ingest_date, list_value(UNPACK(COLUMNS(* EXCLUDE ingest_date)::VARCHAR))
FROM stg_sellers
UNION ALL SELECT 'reviews', ingest_date, list_value(UNPACK(COLUMNS(* EXCLUDE ingest_date)::VARCHAR))
FROM stg_order_reviews
UNION ALL SELECT 'category_translation', ingest_date, list_value(UNPACK(COLUMNS(* EXCLUDE ingest_date)::VARCHAR))
FROM stg_category_translation
