SELECT order_id, order_item_id, ingest_date, product_id, seller_id, price,
       stg_orders.order_id IS NOT NULL AS has_order, customer_id, order_status, order_purchase_ts
FROM stg_order_items
LEFT JOIN stg_orders USING (order_id, ingest_date)
