WITH sold AS (
    SELECT order_purchase_ts::DATE AS purchase_date, count(DISTINCT order_id) AS cnt, sum(price) AS gross
    FROM $current_orders LEFT JOIN $current_items USING (order_id)
    GROUP BY purchase_date
), calendar AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS purchase_date
    FROM sold
)
SELECT purchase_date, coalesce(cnt, 0) AS orders_cnt, coalesce(gross, 0)::DECIMAL(22, 2) AS revenue,
       (sum(revenue) OVER (ORDER BY purchase_date ROWS 6 PRECEDING))::DECIMAL(22, 2) AS revenue_7d,
       (sum(revenue) OVER (ORDER BY purchase_date))::DECIMAL(22, 2) AS revenue_to_date
FROM calendar
LEFT JOIN sold USING (purchase_date)
