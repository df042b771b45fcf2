SELECT feed, ingest_date, feed || '/ingest_date=' || ingest_date AS batch_folder, count(record_text) AS records_cnt
FROM $landed_files
LEFT JOIN feed_records USING (file_id)
GROUP BY ALL
