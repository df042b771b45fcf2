SELECT vals[1] AS review_id, vals[2] AS order_id, vals[3]::INTEGER AS review_score,
       vals[4] AS review_comment_title, vals[5] AS review_comment_message,
       vals[6]::TIMESTAMP AS review_creation_date, vals[7]::TIMESTAMP AS review_answer_timestamp, ingest_date
FROM $rows_after_loading
WHERE feed = 'reviews'
