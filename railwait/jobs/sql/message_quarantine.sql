WITH messages AS (
    SELECT *, try(decode(msg_value)) AS payload,
           CASE WHEN json_valid(payload) THEN payload::JSON END AS doc,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'skipped'
                WHEN payload IS NULL THEN 'bad_utf8'
                WHEN doc IS NULL THEN 'bad_json'
                WHEN json_type(doc) = 'NULL' THEN 'skipped'
                ELSE 'ok' END AS state
    FROM topic_messages
)
SELECT msg_partition, msg_offset, msg_timestamp, state AS reason, hex(msg_value) AS value_hex,
       count(*) AS deliveries
FROM messages
WHERE state IN ('bad_utf8', 'bad_json')
GROUP BY ALL
