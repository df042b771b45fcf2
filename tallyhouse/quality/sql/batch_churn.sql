WITH keyed AS (
    SELECT table_name, ingest_date, vals[:key_size] AS key, vals,
           dense_rank() OVER (PARTITION BY table_name ORDER BY ingest_date) AS batch_no
    FROM $staged_rows
    JOIN $staged_feeds USING (feed)
), dates AS (
    SELECT DISTINCT table_name, batch_no, ingest_date FROM keyed
), counted AS (
    SELECT table_name, batch_no,
           count(*) FILTER (earlier IS NULL) AS inserted_cnt,
           count(*) FILTER (earlier IS NOT NULL AND vals IS NOT NULL AND earlier IS DISTINCT FROM vals) AS updated_cnt,
           count(*) FILTER (vals IS NULL) AS deleted_cnt,
           count(later) FILTER (vals IS NULL) AS returned_cnt,
           deleted_cnt * 100 > count(earlier) * 5 AS looks_incomplete
    FROM keyed
    FULL JOIN (SELECT table_name, batch_no + 1 AS batch_no, key, vals AS earlier FROM keyed)
        USING (table_name, batch_no, key)
    LEFT JOIN (SELECT table_name, batch_no - 1 AS batch_no, key, vals AS later FROM keyed)
        USING (table_name, batch_no, key)
    GROUP BY table_name, batch_no
)
SELECT * EXCLUDE batch_no
FROM dates
JOIN (SELECT table_name, batch_no + 1 AS batch_no, ingest_date AS previous_ingest_date FROM dates)
    USING (table_name, batch_no)
JOIN counted USING (table_name, batch_no)
