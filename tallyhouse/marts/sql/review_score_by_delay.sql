SELECT (order_delivered_customer_date::DATE - order_estimated_delivery_date)::INTEGER AS delay_days,
       count(*) AS reviews_cnt, count(*) FILTER (review_score <= 2) AS low_score_cnt,
       avg(review_score) AS avg_review_score
FROM $current_reviews
JOIN $current_orders USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY delay_days
