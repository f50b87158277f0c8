WITH polls AS (
    SELECT *, coalesce(error IS NULL AND status < 400, false) AS answered,
           CASE WHEN json_valid(body) THEN body::JSON END AS doc,
           answered AND json_type(doc) IS NOT DISTINCT FROM 'ARRAY' AS good
    FROM feed_snapshots
), elements AS (
    SELECT snapshot_id, unnest(doc -> '$[*]') AS record,
           unnest(range(json_array_length(doc)::INT))::INT AS element_index
    FROM polls
    WHERE good
), taken AS (
    SELECT *, json_type(record) = 'OBJECT' AS is_object
    FROM elements
    QUALIFY count(*) FILTER (NOT is_object) OVER (
        PARTITION BY snapshot_id ORDER BY element_index
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) <= 10
), counts AS (
    SELECT snapshot_id, count(*) FILTER (is_object)::INT AS sent,
           count(*) FILTER (NOT is_object)::INT AS failed
    FROM polls LEFT JOIN taken USING (snapshot_id)
    GROUP BY snapshot_id
)
SELECT snapshot_id, url,
       CASE WHEN NOT answered THEN 'request_failed'
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN NOT good THEN 'not_array'
            WHEN failed > 10 THEN 'too_many_failures'
            WHEN sent = 0 THEN 'nothing_sent'
            ELSE 'ok' END AS outcome,
       CASE WHEN good THEN json_array_length(doc)::INT END AS received, sent, failed
FROM polls JOIN counts USING (snapshot_id)
