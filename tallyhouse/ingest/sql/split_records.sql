-- Every record with its unquoted fields, which are null as a whole if its quoting is broken.
SELECT file_id, record_text,
       CASE WHEN regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
           CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
           FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)
       ] END AS fields
FROM feed_records
