SELECT row_number() OVER (ORDER BY first_ingest_date, product_id) AS product_sk, * EXCLUDE ingest_date,
       ingest_date AS src_ingest_date, ingest_date = max(ingest_date) OVER () AS is_active
FROM (
    SELECT *, min(ingest_date) OVER (PARTITION BY product_id) AS first_ingest_date
    FROM stg_products
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY product_id)
)
