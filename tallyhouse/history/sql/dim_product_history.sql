WITH batches AS (
    SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS batch_no
    FROM (SELECT DISTINCT ingest_date FROM stg_products)
), states AS (
    SELECT batch_no, ingest_date, struct_pack(*COLUMNS('product_')) AS state
    FROM stg_products JOIN batches USING (ingest_date)
), runs AS (
    SELECT state, min(ingest_date) AS valid_from, max(batch_no) + 1 AS batch_no
    FROM (SELECT *, batch_no - row_number() OVER (PARTITION BY state ORDER BY batch_no) AS run FROM states)
    GROUP BY state, run
)
SELECT state.*, (row_number() OVER (PARTITION BY state.product_id ORDER BY valid_from))::INTEGER AS version_no,
       valid_from, ingest_date AS valid_to, ingest_date IS NULL AS is_current
FROM runs
LEFT JOIN batches USING (batch_no)
