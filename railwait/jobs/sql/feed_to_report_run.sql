WITH polls AS (
    SELECT *, coalesce(error IS NULL AND status < 400, false) AS answered,
           CASE WHEN json_valid(body) THEN body::JSON END AS doc,
           answered AND json_type(doc) IS NOT DISTINCT FROM 'ARRAY' AS good
    FROM feed_snapshots
), elements AS (
    SELECT snapshot_id, unnest(doc -> '$[*]') AS record,
           unnest(range(json_array_length(doc)::INT))::INT AS element_index
    FROM polls
    WHERE good
), taken AS (
    SELECT *, json_type(record) = 'OBJECT' AS is_object
    FROM elements
    QUALIFY count(*) FILTER (NOT is_object) OVER (
        PARTITION BY snapshot_id ORDER BY element_index
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) <= 10
), bronze AS (
    SELECT record ->> '$.lineName' AS line_name, record ->> '$.stationName' AS station,
           CASE WHEN json_type(record, '$.timeToStation') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(record ->> '$.timeToStation' AS BIGINT) END AS seconds
    FROM taken
    WHERE is_object
)
SELECT line_name, count(*) AS bronze_records, count(seconds) AS gold_records,
       count(DISTINCT station) FILTER (seconds IS NOT NULL) AS stations,
       avg(seconds) / 60 AS avg_wait_min, min(seconds) / 60 AS next_train_min
FROM bronze
GROUP BY line_name
