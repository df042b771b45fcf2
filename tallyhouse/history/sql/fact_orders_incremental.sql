WITH facts AS (
    SELECT * EXCLUDE ingest_date, dense_rank() OVER (ORDER BY ingest_date DESC) AS age FROM $order_facts_by_batch
), later AS (
    SELECT * EXCLUDE age FROM facts WHERE age = 1
), earlier AS (
    SELECT * EXCLUDE age FROM facts WHERE age = 2
)
SELECT if(order_id IN (SELECT order_id FROM earlier), 'update', 'insert') AS change_type, *
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT 'delete', * FROM earlier ANTI JOIN later USING (order_id)
