-- The product history once every sound file has replaced its batch, compared with the history before.
WITH starting AS MATERIALIZED $dim_product_history,
loaded AS MATERIALIZED $load_stg_products,
corrected AS (
    WITH stg_products AS (SELECT * FROM loaded)
    SELECT * EXCLUDE (version_no, is_current) FROM $dim_product_history
), earlier AS (
    SELECT * EXCLUDE (version_no, is_current) FROM starting
)
SELECT corrected.*,
       CASE WHEN earlier.product_id IS NULL THEN 'insert'
            WHEN earlier IS NOT DISTINCT FROM corrected THEN 'same'
            ELSE 'update' END AS change_type
FROM corrected
LEFT JOIN earlier ON earlier.product_id = corrected.product_id AND earlier.valid_from = corrected.valid_from
