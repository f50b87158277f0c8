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
SELECT printf('arrivals_raw_%s_p%d_o%d.json',
              strftime(msg_timestamp AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S%f'),
              msg_partition, msg_offset) AS record_name,
       msg_timestamp AS consumed_at, msg_partition, msg_offset, payload
FROM messages
WHERE state = 'ok'
