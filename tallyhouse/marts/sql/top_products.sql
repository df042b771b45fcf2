SELECT (row_number() OVER (ORDER BY items_cnt DESC, product_id))::INTEGER AS sales_rank, product_id, items_cnt
FROM $product_sales
QUALIFY sales_rank <= 10
ORDER BY sales_rank
