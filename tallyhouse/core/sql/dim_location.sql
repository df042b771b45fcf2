WITH readable AS (
    SELECT ingest_date, fields
    FROM $split_records
    JOIN $landed_files USING (file_id)
    WHERE feed = 'geolocation'
    QUALIFY bool_and(len(fields) IS NOT DISTINCT FROM 5) OVER (PARTITION BY ingest_date)
), points AS (
    SELECT DISTINCT fields[1] AS zip_code_prefix, fields[4] AS city, fields[5] AS state,
           try_cast(regexp_extract(fields[2], '^ *[+-]?[0-9]+(\.[0-9]+)? *\z') AS DOUBLE) AS lat,
           try_cast(regexp_extract(fields[3], '^ *[+-]?[0-9]+(\.[0-9]+)? *\z') AS DOUBLE) AS lng
    FROM readable
    WHERE ingest_date = (SELECT max(ingest_date) FROM readable)
      AND zip_code_prefix IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
), places AS (
    SELECT zip_code_prefix, city, state
    FROM points
    GROUP BY zip_code_prefix, city, state
    QUALIFY row_number() OVER (
        PARTITION BY zip_code_prefix ORDER BY city IS NULL, count(*) DESC, city, state NULLS FIRST) = 1
), centres AS (
    SELECT zip_code_prefix, count(*) AS points_cnt,
           list_sort(list(lat))[(count(*) + 1) // 2] AS lat, list_sort(list(lng))[(count(*) + 1) // 2] AS lng
    FROM points
    GROUP BY zip_code_prefix
)
SELECT * FROM places JOIN centres USING (zip_code_prefix)
