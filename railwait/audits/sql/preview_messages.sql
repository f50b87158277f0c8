WITH messages AS (
    SELECT *, try(decode(msg_value)) AS payload,
           CASE WHEN json_valid(payload) THEN payload::JSON END AS doc,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'skipped'
                WHEN payload IS NULL THEN 'bad_utf8'
                WHEN doc IS NULL THEN 'bad_json'
                WHEN json_type(doc) = 'NULL' THEN 'skipped'
                ELSE 'ok' END AS state
    FROM topic_messages
), shown AS (
    SELECT DISTINCT msg_partition, msg_offset,
           if(json_exists(doc, '$.lineName'), doc ->> '$.lineName', 'N/A') AS line_name,
           if(json_exists(doc, '$.stationName'), doc ->> '$.stationName', 'N/A') AS station
    FROM messages
    WHERE state = 'ok'
)
SELECT row_number() OVER (ORDER BY msg_partition, msg_offset)::INT AS position, *
FROM shown
QUALIFY position <= 5
