WITH file_columns AS (
    SELECT file_id, feed, key_size, unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM feed_files JOIN $staged_feeds ON file_name = feed || '.csv'
)
SELECT file_id, feed, name AS column_name, place <= key_size AS required, count(fields) AS checked_cnt,
       count(fields) - count(fields[place]) AS null_cnt, count(*) FILTER (invalid[place]) AS invalid_cnt,
       invalid_cnt = 0 AND (null_cnt = 0 OR NOT required) AS passed
FROM file_columns
LEFT JOIN (SELECT file_id, fields, invalid FROM $checked_records WHERE fault IS DISTINCT FROM 'malformed')
    USING (file_id)
GROUP BY file_id, feed, name, place, key_size
