WITH trips AS (
    SELECT DISTINCT order_id, seller_state, customer_state, delivery_seconds / 3600 AS trip_hours,
           order_delivered_customer_date::DATE > order_estimated_delivery_date AS is_late
    FROM $current_items
    JOIN $delivered_orders USING (order_id, ingest_date)
    LEFT JOIN $newest_sellers USING (seller_id)
    LEFT JOIN $newest_customers USING (customer_id)
)
SELECT seller_state, customer_state, count(*) AS orders_cnt, avg(trip_hours) AS avg_hours,
       list_sort(list(trip_hours))[(count(*) + 1) // 2] AS median_hours,
       list_sort(list(trip_hours))[(9 * count(*) + 9) // 10] AS p90_hours,
       count(*) FILTER (is_late) AS late_cnt
FROM trips
GROUP BY ALL
