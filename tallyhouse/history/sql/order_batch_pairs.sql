-- Each batch of orders but the first, with the batch before it.
SELECT ingest_date AS later_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS earlier_date
FROM (SELECT DISTINCT ingest_date FROM stg_orders)
QUALIFY earlier_date IS NOT NULL
