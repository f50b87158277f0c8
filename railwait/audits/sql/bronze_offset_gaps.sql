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
), paired AS (
    SELECT *, lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS previous
    FROM positioned
)
SELECT msg_partition, previous + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - previous - 1 AS missing
FROM paired
WHERE msg_offset - previous > 1
