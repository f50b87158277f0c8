WITH raw AS (
    SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS doc
    FROM bronze_files
    WHERE starts_with(file_name, 'arrivals_raw_') AND ends_with(file_name, '.json')
), listed AS (
    SELECT *, if(json_type(doc) = 'ARRAY', doc -> '$[*]', [doc]) AS items FROM raw
), records AS (
    SELECT *, unnest(items) AS record, unnest(range(len(items)))::INT AS element_index FROM listed
)
SELECT record ->> '$.id' AS arrival_id, record ->> '$.lineName' AS line_name,
       record ->> '$.stationName' AS station, (record ->> '$.timeToStation')::BIGINT AS seconds
FROM records
WHERE json_type(record, '$.timeToStation') IN ('BIGINT', 'UBIGINT')
  AND try_cast(record ->> '$.timeToStation' AS BIGINT) IS NOT NULL
