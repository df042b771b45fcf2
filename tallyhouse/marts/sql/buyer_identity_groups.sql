WITH RECURSIVE carried AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM stg_customers WHERE customer_unique_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT a.customer_unique_id AS here, b.customer_unique_id AS there
    FROM carried AS a JOIN carried AS b USING (customer_id)
), reach (customer_unique_id, reached) AS (
    SELECT here, there FROM links
    UNION
    SELECT customer_unique_id, there FROM reach JOIN links ON here = reached
)
SELECT customer_unique_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_unique_id
