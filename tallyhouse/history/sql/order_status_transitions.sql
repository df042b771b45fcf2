SELECT *, orders_cnt / sum(orders_cnt) OVER (PARTITION BY ingest_date, from_status) AS share
FROM (
    SELECT later_date AS ingest_date, earlier.order_status AS from_status, later.order_status AS to_status,
           count(*) AS orders_cnt
    FROM $paired_orders
    WHERE earlier IS NOT NULL AND later IS NOT NULL
    GROUP BY ALL
)
