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
), messages AS (
    SELECT *, try(decode(msg_value)) AS payload,
           CASE WHEN json_valid(payload) THEN payload::JSON END AS doc,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'skipped'
                WHEN payload IS NULL THEN 'bad_utf8'
                WHEN doc IS NULL THEN 'bad_json'
                WHEN json_type(doc) = 'NULL' THEN 'skipped'
                ELSE 'ok' END AS state
    FROM topic_messages
), sent AS (
    SELECT msg_partition, msg_offset, state, count(*) AS deliveries FROM messages GROUP BY ALL
), landed AS (
    SELECT msg_partition, msg_offset, count(*) AS files, count(doc) AS valid_files
    FROM positioned
    GROUP BY ALL
)
SELECT msg_partition, msg_offset,
       CASE WHEN state IS NULL THEN 'bronze_only'
            WHEN state <> 'ok' THEN 'unstorable'
            WHEN valid_files > 0 THEN 'landed'
            WHEN valid_files = 0 THEN 'damaged'
            WHEN msg_offset < stored_offset THEN 'lost'
            ELSE 'pending' END AS status,
       coalesce(deliveries, 0) AS deliveries, coalesce(files, 0) AS files
FROM sent
FULL JOIN landed USING (msg_partition, msg_offset)
LEFT JOIN reached USING (msg_partition)
