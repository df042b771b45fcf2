-- The rows of all batches that have a purchase and a delivery time, with the whole seconds between them.
SELECT *, date_diff('second', date_trunc('second', order_purchase_ts),
                    date_trunc('second', order_delivered_customer_date)) AS delivery_seconds
FROM stg_orders
WHERE delivery_seconds IS NOT NULL
