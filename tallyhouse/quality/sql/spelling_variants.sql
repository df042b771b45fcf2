WITH texts (column_name, spelling) AS (
    SELECT 'order_status', order_status FROM $current_orders
    UNION ALL SELECT 'payment_type', payment_type FROM stg_order_payments QUALIFY ingest_date = max(ingest_date) OVER ()
    UNION ALL SELECT 'customer_city', customer_city FROM $newest_customers
    UNION ALL SELECT 'customer_state', customer_state FROM $newest_customers
    UNION ALL SELECT 'seller_city', seller_city FROM $newest_sellers
    UNION ALL SELECT 'seller_state', seller_state FROM $newest_sellers
    UNION ALL SELECT 'product_category_name', product_category_name FROM $newest_products
), counted AS (
    SELECT column_name, spelling, count(*) AS rows_cnt FROM texts WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT *, first_value(spelling) OVER alike AS usual_spelling, first_value(rows_cnt) OVER alike AS usual_rows_cnt
FROM counted
WINDOW alike AS (PARTITION BY column_name, strip_accents(lower(trim(spelling, ' '))) ORDER BY rows_cnt DESC, spelling)
QUALIFY spelling <> usual_spelling
