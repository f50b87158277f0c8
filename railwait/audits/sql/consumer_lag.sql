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
), reached AS (
    SELECT msg_partition, max(msg_offset) AS stored_offset FROM positioned GROUP BY ALL
), once AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_timestamp FROM topic_messages
)
SELECT msg_partition, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, stored_offset,
       count(*) FILTER (stored_offset IS NULL OR msg_offset > stored_offset) AS backlog,
       min(msg_timestamp) FILTER (stored_offset IS NULL OR msg_offset > stored_offset)
           AS oldest_waiting_at
FROM once LEFT JOIN reached USING (msg_partition)
GROUP BY msg_partition, stored_offset
