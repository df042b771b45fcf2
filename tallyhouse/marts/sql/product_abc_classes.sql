SELECT product_id, revenue, row_number() OVER ranking AS revenue_rank,
       (sum(revenue) OVER ranking)::DECIMAL(22, 2) AS cumulative_revenue,
       CASE WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM $product_sales
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
