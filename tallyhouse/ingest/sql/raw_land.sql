SELECT feed, ingest_date, record_text FROM $landed_files JOIN feed_records USING (file_id)
