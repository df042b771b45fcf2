SELECT * EXCLUDE ingest_date FROM $payment_totals_by_batch QUALIFY ingest_date = max(ingest_date) OVER ()
