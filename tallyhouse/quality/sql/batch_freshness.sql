SELECT table_name, coalesce(string_agg(ingest_date::VARCHAR, ',' ORDER BY ingest_date), '') AS ingest_dates,
       count(ingest_date) AS batches_cnt, max(ingest_date) AS max_ingest_date,
       (max(max_ingest_date) OVER () - max_ingest_date)::INTEGER AS days_behind
FROM $staged_feeds
LEFT JOIN $rows_per_batch USING (table_name)
GROUP BY table_name
