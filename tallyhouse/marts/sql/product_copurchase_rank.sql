WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, orders_both / sum(orders_both) OVER (PARTITION BY product_a) AS share,
           count(DISTINCT product_a) OVER () AS n
    FROM $product_links
), scores (step, product_id, neighbours_cnt, score) AS (
    SELECT 0, product_a, count(*), 1 / n FROM links GROUP BY product_a, n
    UNION ALL
    SELECT step + 1, product_b, count(*), 0.15::DOUBLE / n + 0.85 * sum(score * share)
    FROM scores JOIN links ON product_a = product_id
    WHERE step < 20
    GROUP BY step, product_b, n
)
SELECT product_id, neighbours_cnt, score FROM scores WHERE step = 20
