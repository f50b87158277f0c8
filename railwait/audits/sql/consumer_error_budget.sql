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
SELECT msg_partition, time_bucket(INTERVAL 2 MINUTE, msg_timestamp) AS cycle_start,
       count(*) FILTER (state = 'ok') AS ok, count(*) FILTER (state = 'skipped') AS skipped,
       count(*) FILTER (state LIKE 'bad%') AS errors, errors > 20 AS over_budget,
       list_sort(list(msg_offset) FILTER (state LIKE 'bad%'))[21] AS stop_offset
FROM messages
GROUP BY msg_partition, cycle_start
