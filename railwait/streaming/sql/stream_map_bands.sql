WITH located AS (
    SELECT * FROM stations WHERE NOT isnan(lat) AND NOT isnan(lon)
), messages AS (
    SELECT try(decode(msg_value)) AS payload,
           CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM topic_messages
), waits AS (
    SELECT doc ->> '$.stationName' AS station, (doc ->> '$.timeToStation')::BIGINT AS seconds
    FROM messages
    WHERE json_type(doc, '$.timeToStation') IN ('BIGINT', 'UBIGINT')
      AND try_cast(doc ->> '$.timeToStation' AS BIGINT) IS NOT NULL
)
SELECT station,
       CASE WHEN seconds < 120 THEN 'red' WHEN seconds < 300 THEN 'orange' ELSE 'green' END
           AS color,
       lat, lon, count(*) AS arrivals, min(seconds) AS min_seconds
FROM waits JOIN located USING (station)
GROUP BY ALL
