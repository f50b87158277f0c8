WITH raw AS (
    SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS doc
    FROM bronze_files
    WHERE starts_with(file_name, 'arrivals_raw_') AND ends_with(file_name, '.json')
), named AS (
    SELECT *,
           regexp_extract(file_name, '^arrivals_raw_(\d{8}T\d{12})_p(\d+)_o(\d+)\.json$',
                          ['t', 'p', 'o']) AS parts,
           try_strptime(parts['t'], '%Y%m%dT%H%M%S%f') AT TIME ZONE 'UTC' AS consumed_at,
           try_cast(parts['p'] AS INT) AS msg_partition, try_cast(parts['o'] AS BIGINT) AS msg_offset
    FROM raw
), positioned AS (
    SELECT * FROM named
    WHERE consumed_at IS NOT NULL AND msg_partition IS NOT NULL AND msg_offset IS NOT NULL
), sound AS (
    SELECT * FROM positioned
    WHERE doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY file_name) = 1
), listed AS (
    SELECT *, if(json_type(doc) = 'ARRAY', doc -> '$[*]', [doc]) AS items FROM sound
), records AS (
    SELECT *, unnest(items) AS record, unnest(range(len(items)))::INT AS element_index FROM listed
)
SELECT msg_partition, msg_offset, element_index,
       record ->> '$.id' AS arrival_id, record ->> '$.lineName' AS line_name,
       record ->> '$.stationName' AS station, (record ->> '$.timeToStation')::BIGINT AS seconds
FROM records
WHERE json_type(record, '$.timeToStation') IN ('BIGINT', 'UBIGINT')
  AND try_cast(record ->> '$.timeToStation' AS BIGINT) IS NOT NULL
