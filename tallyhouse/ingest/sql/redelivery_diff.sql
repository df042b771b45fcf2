WITH files AS (
    SELECT file_id, feed, ingest_date FROM $feed_file_verdicts WHERE sound
), stored AS (
    SELECT file_id, vals[1] AS key_1, if(key_size = 2, vals[2], '') AS key_2, vals AS stored_vals
    FROM $staged_rows JOIN files USING (feed, ingest_date) JOIN $staged_feeds USING (feed)
), paired AS (
    SELECT file_id, vals, stored_vals FROM $checked_records FULL JOIN stored USING (file_id, key_1, key_2)
)
SELECT file_id, feed, ingest_date,
       count(vals) FILTER (stored_vals IS NULL) AS added_cnt,
       count(stored_vals) FILTER (vals IS NULL) AS removed_cnt,
       count(vals) FILTER (stored_vals IS NOT NULL AND vals IS DISTINCT FROM stored_vals) AS changed_cnt,
       count(vals) FILTER (vals IS NOT DISTINCT FROM stored_vals) AS same_cnt
FROM files
LEFT JOIN paired USING (file_id)
GROUP BY ALL
