-- The printed values of the records of each last sound file.
SELECT feed, ingest_date, vals FROM $checked_records WHERE file_id IN (SELECT file_id FROM $loaded_files)
