WITH polls AS (
    SELECT *, coalesce(error IS NULL AND status < 400, false) AS answered,
           CASE WHEN json_valid(body) THEN body::JSON END AS doc,
           answered AND json_type(doc) IS NOT DISTINCT FROM 'ARRAY' AS good
    FROM feed_snapshots
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, snapshot_id)
            - row_number() OVER (PARTITION BY url, body ORDER BY fetched_at, snapshot_id) AS spell
    FROM polls
    WHERE good
)
SELECT first(snapshot_id ORDER BY fetched_at, snapshot_id) AS first_snapshot_id, url,
       min(fetched_at) AS frozen_from, max(fetched_at) AS frozen_until,
       count(DISTINCT fetched_at) AS polls
FROM numbered
WHERE json_array_length(doc) > 0
GROUP BY url, body, spell
HAVING count(DISTINCT fetched_at) > 1
