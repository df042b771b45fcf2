SELECT order_purchase_ts::DATE AS purchase_date, count(DISTINCT order_id) AS orders_cnt
FROM stg_orders
WHERE order_purchase_ts IS NOT NULL
GROUP BY purchase_date
