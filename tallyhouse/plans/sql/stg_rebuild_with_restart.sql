SELECT feed, ingest_date, if(sound, 'loaded', 'rejected') AS outcome, records_cnt,
       if(sound, records_cnt, 0) AS stored_rows
FROM $feed_file_verdicts
WHERE file_id IN (SELECT file_id FROM $landed_files)
