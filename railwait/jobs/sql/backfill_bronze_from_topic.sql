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
), messages AS (
    SELECT *, try(decode(msg_value)) AS payload,
           CASE WHEN json_valid(payload) THEN payload::JSON END AS doc,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'skipped'
                WHEN payload IS NULL THEN 'bad_utf8'
                WHEN doc IS NULL THEN 'bad_json'
                WHEN json_type(doc) = 'NULL' THEN 'skipped'
                ELSE 'ok' END AS state
    FROM topic_messages
)
SELECT msg_partition, msg_offset, 'bronze' AS source, content AS payload FROM sound
UNION ALL
SELECT DISTINCT msg_partition, msg_offset, 'topic', payload
FROM messages ANTI JOIN sound USING (msg_partition, msg_offset)
WHERE state = 'ok'
