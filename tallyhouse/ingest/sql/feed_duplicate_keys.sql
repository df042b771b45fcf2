SELECT file_id, feed, key_1, key_2, count(*) AS copies, count(DISTINCT vals) AS versions
FROM $checked_records
WHERE fault = 'duplicate_key'
GROUP BY ALL
