SELECT label AS tbl, count(*) FILTER (ingest_date = DATE '2025-12-03') AS rows_cnt
FROM $staged_feeds
LEFT JOIN $staged_rows USING (feed)
GROUP BY label
