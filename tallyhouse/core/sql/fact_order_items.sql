SELECT order_id, order_item_id, product_sk, seller_sk, product_id, seller_id, customer_id, order_status,
       order_purchase_ts::DATE AS order_purchase_date, price, freight_value
FROM $current_items
JOIN $current_orders USING (order_id)
LEFT JOIN $numbered_products USING (product_id)
LEFT JOIN $numbered_sellers USING (seller_id)
