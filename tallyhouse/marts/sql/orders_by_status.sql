SELECT order_status, count(*) AS count FROM $current_orders GROUP BY order_status ORDER BY count DESC
