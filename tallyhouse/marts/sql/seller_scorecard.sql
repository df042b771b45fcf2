WITH supplied AS (
    SELECT * FROM $current_items JOIN $current_orders USING (order_id, ingest_date) WHERE seller_id IS NOT NULL
), sales AS (
    SELECT seller_id, count(*) AS items_cnt, count(DISTINCT order_id) AS orders_cnt,
           coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue,
           count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_items
    FROM supplied
    GROUP BY seller_id
), scores AS (
    SELECT seller_id, count(review_score) AS reviews_cnt, avg(review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM supplied)
    LEFT JOIN (SELECT * FROM $current_reviews WHERE review_score BETWEEN 1 AND 5) USING (order_id)
    GROUP BY seller_id
)
SELECT * FROM sales JOIN scores USING (seller_id)
