SELECT table_name, ingest_date, column_name, count(*) - count(val) AS null_cnt, count(*) AS rows_cnt,
       null_cnt / rows_cnt AS null_share,
       null_share - lag(null_share) OVER (PARTITION BY table_name, column_name ORDER BY ingest_date) AS share_change
FROM (
    SELECT table_name, ingest_date, unnest(names) AS column_name, unnest(vals) AS val
    FROM $staged_rows JOIN $staged_feeds USING (feed)
)
GROUP BY table_name, ingest_date, column_name
