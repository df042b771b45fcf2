-- The printed rows of the staging tables once every sound file has replaced its batch.
SELECT feed, ingest_date, vals FROM $loaded_records
UNION ALL
SELECT feed, ingest_date, vals FROM $staged_rows ANTI JOIN $loaded_files USING (feed, ingest_date)
