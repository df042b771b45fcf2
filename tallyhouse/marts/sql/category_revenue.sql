SELECT coalesce(product_category_name_english, product_category_name, 'unknown') AS category, count(*) AS items_cnt,
       coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue
FROM $newest_items
LEFT JOIN $newest_products USING (product_id)
LEFT JOIN (SELECT * FROM stg_category_translation QUALIFY ingest_date = max(ingest_date) OVER ())
    USING (product_category_name)
GROUP BY category
