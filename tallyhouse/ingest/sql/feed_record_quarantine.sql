SELECT file_id, feed, ingest_date, record_text, fault, column_name FROM $checked_records WHERE fault IS NOT NULL
