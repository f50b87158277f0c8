WITH raw AS (
    SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS doc
    FROM bronze_files
    WHERE starts_with(file_name, 'arrivals_raw_') AND ends_with(file_name, '.json')
), listed AS (
    SELECT *, if(json_type(doc) = 'ARRAY', doc -> '$[*]', [doc]) AS items FROM raw
), records AS (
    SELECT *, unnest(items) AS record, unnest(range(len(items)))::INT AS element_index FROM listed
)
SELECT file_name, element_index,
       CASE WHEN doc IS NULL THEN 'invalid_json'
            WHEN json_type(record) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(record, '$.timeToStation') IS NULL THEN 'wait_absent'
            WHEN json_type(record, '$.timeToStation') = 'NULL' THEN 'wait_null'
            WHEN json_type(record, '$.timeToStation') NOT IN ('BIGINT', 'UBIGINT')
              OR try_cast(record ->> '$.timeToStation' AS BIGINT) IS NULL THEN 'wait_not_integer'
       END AS reason
FROM records
WHERE reason IS NOT NULL
