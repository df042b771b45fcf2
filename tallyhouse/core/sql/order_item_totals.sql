SELECT * EXCLUDE ingest_date FROM $item_totals_by_batch QUALIFY ingest_date = max(ingest_date) OVER ()
