WITH raw AS (
    SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS doc,
           regexp_extract(file_name, '^arrivals_raw_(\d{8}T\d{12})_p(\d+)_o(\d+)\.json$',
                          ['t', 'p', 'o']) AS parts
    FROM bronze_files
    WHERE starts_with(file_name, 'arrivals_raw_') AND ends_with(file_name, '.json')
), listed AS (
    SELECT if(json_type(doc) = 'ARRAY', doc -> '$[*]', [doc]) AS items,
           coalesce(
               CASE WHEN try_cast(parts['p'] AS INT) IS NOT NULL
                     AND try_cast(parts['o'] AS BIGINT) IS NOT NULL
                    THEN try_strptime(parts['t'], '%Y%m%dT%H%M%S%f') AT TIME ZONE 'UTC' END,
               modified_at
           ) AS consumed_at
    FROM raw
), records AS (
    SELECT consumed_at, unnest(items) AS record, unnest(range(len(items)))::INT AS place FROM listed
)
SELECT record ->> '$.id' AS arrival_id, record ->> '$.lineName' AS line_name,
       record ->> '$.stationName' AS station,
       CASE WHEN json_type(record, '$.timeToStation') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> '$.timeToStation' AS BIGINT) END AS seconds,
       record ->> '$.vehicleId' AS vehicle_id, record ->> '$.direction' AS direction,
       record ->> '$.platformName' AS platform,
       coalesce(
           try_strptime(record ->> '$.ingested_at', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])
               AT TIME ZONE 'UTC',
           consumed_at
       ) AS ingested_at,
       coalesce(
           CASE WHEN json_type(record, '$.batch_index') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(record ->> '$.batch_index' AS INT) END,
           place
       ) AS batch_index,
       consumed_at
FROM records
WHERE json_type(record) = 'OBJECT'
