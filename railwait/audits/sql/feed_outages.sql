WITH polls AS (
    SELECT *, coalesce(error IS NULL AND status < 400, false) AS answered,
           CASE WHEN json_valid(body) THEN body::JSON END AS doc,
           answered AND json_type(doc) IS NOT DISTINCT FROM 'ARRAY' AS good
    FROM feed_snapshots
), numbered AS (
    SELECT *, count(*) FILTER (good) OVER feed AS successes,
           min(fetched_at) FILTER (good)
               OVER (feed ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered_at
    FROM polls
    WINDOW feed AS (PARTITION BY url ORDER BY fetched_at, snapshot_id)
)
SELECT first(snapshot_id ORDER BY fetched_at, snapshot_id) AS first_snapshot_id, url,
       min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS failed_polls,
       recovered_at
FROM numbered
WHERE NOT good
GROUP BY url, successes, recovered_at
