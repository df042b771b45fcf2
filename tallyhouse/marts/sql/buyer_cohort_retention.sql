WITH placed AS (
    SELECT *, min(purchase_month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM $buyer_orders
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_buyers FROM placed GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_month)::INTEGER AS months_since,
       count(DISTINCT customer_unique_id) AS active_buyers, cohort_buyers, active_buyers / cohort_buyers AS retention
FROM placed
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_buyers
