-- The records of staged feeds with their printed values, their key and their fault.
WITH valued AS (
    SELECT *, list_transform(fields, lambda field, i: CASE
        WHEN kinds[i] = 'VARCHAR' THEN field
        WHEN kinds[i] = 'INTEGER' AND regexp_full_match(field, ' *[+-]?[0-9]+ *')
            THEN try_cast(field AS INTEGER)::VARCHAR
        WHEN kinds[i] = 'DECIMAL(12,2)' AND regexp_full_match(field, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(try_cast(field AS DECIMAL(30, 2)) AS DECIMAL(12, 2))::VARCHAR
        WHEN kinds[i] IN ('TIMESTAMP', 'DATE') AND trim(field) NOT LIKE '0000%' AND regexp_full_match(
                field, ' *[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{1,6})?)? *')
            THEN left(try_cast(trim(field) AS TIMESTAMP)::VARCHAR, if(kinds[i] = 'DATE', 10, 26))
        END) AS vals
    FROM $split_records
    JOIN feed_files USING (file_id)
    JOIN $staged_feeds ON file_name = feed || '.csv'
), flagged AS (
    SELECT *, list_transform(fields, lambda field, i: field IS NOT NULL AND vals[i] IS NULL) AS invalid,
           vals[1] AS key_1, if(key_size = 2, vals[2], '') AS key_2
    FROM valued
), judged AS (
    SELECT *, CASE WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed'
                   WHEN list_contains(invalid, true) THEN 'bad_value'
                   WHEN key_1 IS NULL OR key_2 IS NULL THEN 'null_key' END AS own_fault
    FROM flagged
)
SELECT file_id, feed, ingest_date, record_text, fields, vals, invalid, key_1, key_2,
       coalesce(own_fault, CASE WHEN count(*) OVER (PARTITION BY file_id, own_fault, key_1, key_2) > 1
                                THEN 'duplicate_key' END) AS fault,
       CASE own_fault WHEN 'bad_value' THEN names[list_position(invalid, true)]
                      WHEN 'null_key' THEN names[if(key_1 IS NULL, 1, 2)] END AS column_name
FROM judged
