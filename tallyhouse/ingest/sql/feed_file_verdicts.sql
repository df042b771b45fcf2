SELECT file_id, files.feed, files.ingest_date, count(record_text) AS records_cnt,
       count(*) FILTER (fault = 'malformed') AS malformed_cnt,
       count(*) FILTER (fault = 'bad_value') AS bad_value_cnt,
       count(*) FILTER (fault = 'null_key') AS null_key_cnt,
       count(*) FILTER (fault = 'duplicate_key') AS duplicate_key_cnt,
       count(fault) = 0 AS sound
FROM (SELECT * FROM feed_files JOIN $staged_feeds ON file_name = feed || '.csv') AS files
LEFT JOIN $checked_records USING (file_id)
GROUP BY ALL
