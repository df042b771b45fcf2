SELECT product_category_name,
       (row_number() OVER (PARTITION BY product_category_name ORDER BY revenue DESC, product_id))::INTEGER
           AS category_rank,
       product_id, items_cnt, revenue
FROM $product_sales
LEFT JOIN $newest_products USING (product_id)
QUALIFY category_rank <= 3
