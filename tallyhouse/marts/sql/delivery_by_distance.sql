WITH centres AS (
    SELECT zip_code_prefix, radians(lat) AS lat, radians(lng) AS lng FROM $dim_location
), trips AS (
    SELECT freight_value, order_delivered_customer_date::DATE > order_estimated_delivery_date AS is_late,
           floor(epoch(order_delivered_customer_date)) - floor(epoch(order_purchase_ts)) AS seconds,
           2 * 6371 * asin(sqrt(
               sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ^ 2)) AS km
    FROM $current_items
    JOIN $current_orders USING (order_id)
    LEFT JOIN $newest_sellers USING (seller_id)
    LEFT JOIN $newest_customers USING (customer_id)
    LEFT JOIN centres AS a ON a.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN centres AS b ON b.zip_code_prefix = customer_zip_code_prefix
)
SELECT (floor(km / 100) * 100)::INTEGER AS from_km, count(*) AS items_cnt,
       coalesce(sum(freight_value), 0)::DECIMAL(22, 2) AS freight_sum, avg(seconds) / 3600 AS avg_hours,
       count(*) FILTER (is_late) AS late_items
FROM trips
GROUP BY from_km
