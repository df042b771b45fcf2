SELECT cutoff_date, ingest_date AS src_ingest_date, facts.* EXCLUDE ingest_date
FROM (VALUES (DATE '2025-11-11'), (DATE '2025-11-15')) AS cutoffs (cutoff_date)
JOIN $order_facts_by_batch AS facts ON ingest_date <= cutoff_date
QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY cutoff_date)
