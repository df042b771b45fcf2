SELECT dates.ingest_date, feed, count(file_id) > 0 AS arrived, count(file_id) AS files_cnt,
       max(file_id) AS last_file_id, arg_max(received_at, file_id) AS last_received_at
FROM (
    SELECT ingest_date, unnest((SELECT list(feed) || ['geolocation'] FROM $staged_feeds)) AS feed
    FROM (SELECT DISTINCT ingest_date FROM feed_files)
) AS dates
LEFT JOIN feed_files ON feed_files.ingest_date = dates.ingest_date AND file_name = feed || '.csv'
GROUP BY ALL
