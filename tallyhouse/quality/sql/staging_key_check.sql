WITH keys AS (
    SELECT table_name, ingest_date, vals[1:key_size] AS key, list_count(vals[1:key_size]) = key_size AS filled,
           count(*) AS copies
    FROM $staged_rows JOIN $staged_feeds USING (feed)
    GROUP BY ALL
)
SELECT table_name, ingest_date, sum(copies)::BIGINT AS rows_cnt,
       sum(if(filled, 0, copies))::BIGINT AS null_key_rows,
       sum(if(filled AND copies > 1, copies, 0))::BIGINT AS duplicate_key_rows,
       bool_and(filled AND copies = 1) AS passed
FROM keys
GROUP BY ALL
