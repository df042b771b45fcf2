WITH expected AS (
    SELECT ingest_date, unnest((SELECT list(feed) FROM $staged_feeds)) AS feed
    FROM (SELECT DISTINCT ingest_date FROM feed_files)
), stored AS (
    SELECT feed, ingest_date, count(*) AS stored_cnt FROM $staged_rows GROUP BY ALL
)
SELECT ingest_date, feed,
       CASE WHEN bool_or(sound) THEN 'loaded' WHEN count(file_id) > 0 THEN 'rejected' ELSE 'missing' END AS outcome,
       max(file_id) FILTER (sound) AS loaded_file_id,
       count(*) FILTER (NOT sound) AS rejected_files,
       coalesce(max(stored_cnt), 0) AS rows_before,
       coalesce(arg_max(records_cnt, file_id) FILTER (sound), rows_before) AS rows_after
FROM expected
LEFT JOIN stored USING (feed, ingest_date)
LEFT JOIN $feed_file_verdicts USING (feed, ingest_date)
GROUP BY ingest_date, feed
