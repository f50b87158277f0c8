WITH bronze AS (
    SELECT strlen(content) AS size,
           CASE WHEN NOT ends_with(file_name, '.json') THEN NULL
                WHEN json_valid(content) THEN json_type(content)
                ELSE 'INVALID' END AS kind
    FROM bronze_files
), layers AS (
    SELECT 'bronze' AS layer, count(*) AS files, coalesce(sum(size), 0) AS bytes,
           count(kind) AS json_files, count(*) FILTER (kind = 'OBJECT') AS objects,
           count(*) FILTER (kind = 'ARRAY') AS lists, count(*) FILTER (kind = 'INVALID') AS invalid,
           json_files - objects - lists - invalid AS others
    FROM bronze
    UNION ALL BY NAME
    SELECT 'staging' AS layer, count(*) AS files, coalesce(sum(strlen(content)), 0) AS bytes
    FROM staged_files
    UNION ALL BY NAME
    SELECT 'gold' AS layer, count(*) AS files, coalesce(sum(size_bytes), 0) AS bytes,
           count(*) FILTER (ends_with(file_path, '.parquet')) AS parquet_files,
           coalesce(sum(size_bytes) FILTER (ends_with(file_path, '.parquet')), 0) AS parquet_bytes
    FROM lake_files
    WHERE lake_files.layer = 'gold'
)
SELECT layer, metric, value::BIGINT AS value
FROM (UNPIVOT layers ON COLUMNS(* EXCLUDE (layer)) INTO NAME metric VALUE value)
