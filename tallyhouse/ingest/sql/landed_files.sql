-- The last file of each feed and load date.
SELECT replace(file_name, '.csv', '') AS feed, ingest_date, max(file_id) AS file_id
FROM feed_files
WHERE file_name = 'geolocation.csv' OR file_name IN (SELECT feed || '.csv' FROM $staged_feeds)
GROUP BY ALL
