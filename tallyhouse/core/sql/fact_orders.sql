SELECT * EXCLUDE ingest_date FROM $order_facts_by_batch QUALIFY ingest_date = max(ingest_date) OVER ()
