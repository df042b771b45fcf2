-- The sellers' own newest batch.
SELECT * FROM stg_sellers WHERE ingest_date = (SELECT max(ingest_date) FROM stg_sellers)
