SELECT order_id, order_item_id, product_id, order_purchase_ts::DATE AS order_purchase_date,
       known.ingest_date AS product_ingest_date, known.product_category_name AS category_at_purchase,
       newest.product_category_name AS current_category
FROM $current_items
JOIN $current_orders USING (order_id)
LEFT JOIN stg_products AS known USING (product_id)
LEFT JOIN $newest_products AS newest USING (product_id)
WHERE order_purchase_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY if(known.ingest_date <= order_purchase_date, known.ingest_date, NULL) DESC NULLS LAST, known.ingest_date
) = 1
