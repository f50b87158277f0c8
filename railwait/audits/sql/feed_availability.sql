WITH polls AS (
    SELECT *, coalesce(error IS NULL AND status < 400, false) AS answered,
           CASE WHEN json_valid(body) THEN body::JSON END AS doc,
           answered AND json_type(doc) IS NOT DISTINCT FROM 'ARRAY' AS good
    FROM feed_snapshots
)
SELECT url, line_name, count(snapshot_id) AS polls, count(*) FILTER (good) AS good_polls,
       avg(good::INT) AS availability, max(fetched_at) FILTER (good) AS last_good_at
FROM feed_endpoints FULL JOIN polls USING (url)
GROUP BY ALL
