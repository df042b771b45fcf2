SELECT table_name, ingest_date, count(*) AS rows_cnt,
       rows_cnt - lag(rows_cnt) OVER (PARTITION BY table_name ORDER BY ingest_date) AS rows_change
FROM $staged_rows
JOIN $staged_feeds USING (feed)
GROUP BY table_name, ingest_date
ORDER BY table_name, ingest_date
