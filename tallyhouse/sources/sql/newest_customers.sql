-- The customers' own newest batch.
SELECT * FROM stg_customers WHERE ingest_date = (SELECT max(ingest_date) FROM stg_customers)
