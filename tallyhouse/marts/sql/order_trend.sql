SELECT date_trunc('month', order_purchase_ts)::DATE AS purchase_month, order_status, count(*) AS orders_cnt
FROM $current_orders
GROUP BY ALL
