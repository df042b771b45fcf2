-- The last sound file of each feed and load date.
SELECT feed, ingest_date, max(file_id) AS file_id, arg_max(records_cnt, file_id) AS records_cnt
FROM $feed_file_verdicts
WHERE sound
GROUP BY ALL
