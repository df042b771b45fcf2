SELECT fields[1] AS zip_code_prefix, fields[2] AS lat, fields[3] AS lng, fields[4] AS city, fields[5] AS state,
       ingest_date
FROM $split_records
JOIN $landed_files USING (file_id)
WHERE feed = 'geolocation' AND ingest_date = DATE '2025-12-03'
QUALIFY bool_and(len(fields) IS NOT DISTINCT FROM 5) OVER ()
