WITH pairs AS (
    SELECT ingest_date AS later_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS earlier_date
    FROM (SELECT DISTINCT ingest_date FROM stg_order_items)
    QUALIFY earlier_date IS NOT NULL
), earlier AS (
    SELECT * EXCLUDE ingest_date FROM stg_order_items JOIN pairs ON ingest_date = earlier_date
), later AS (
    SELECT * EXCLUDE ingest_date FROM stg_order_items JOIN pairs ON ingest_date = later_date
), changes AS (
    SELECT 'update' AS change_type, concat_ws(',',
               if(earlier.product_id IS DISTINCT FROM later.product_id, 'product_id', NULL),
               if(earlier.seller_id IS DISTINCT FROM later.seller_id, 'seller_id', NULL),
               if(earlier.shipping_limit_date IS DISTINCT FROM later.shipping_limit_date, 'shipping_limit_date', NULL),
               if(earlier.price IS DISTINCT FROM later.price, 'price', NULL),
               if(earlier.freight_value IS DISTINCT FROM later.freight_value, 'freight_value', NULL)
           ) AS changed_columns, later.*
    FROM later JOIN earlier USING (later_date, order_id, order_item_id)
    WHERE changed_columns <> ''
    UNION ALL SELECT 'insert', NULL, * FROM later ANTI JOIN earlier USING (later_date, order_id, order_item_id)
    UNION ALL SELECT 'delete', NULL, * FROM earlier ANTI JOIN later USING (later_date, order_id, order_item_id)
)
SELECT later_date AS ingest_date, earlier_date AS previous_ingest_date, * EXCLUDE (later_date, earlier_date)
FROM changes
