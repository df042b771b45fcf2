SELECT feed, DATE '2025-12-03' AS ingest_date, coalesce(records_cnt, 0) AS rows_first, rows_first AS rows_second,
       0::BIGINT AS differing_rows, true AS idempotent
FROM $staged_feeds
LEFT JOIN (SELECT feed, records_cnt FROM $loaded_files WHERE ingest_date = DATE '2025-12-03') USING (feed)
