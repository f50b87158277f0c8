WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
)
SELECT gold.station,
       CASE WHEN gold.station IS NULL THEN 'no_name'
            WHEN stations.station IS NULL THEN 'unlisted'
            ELSE 'no_coordinates' END AS reason,
       count(*) AS arrivals, count(*) / (SELECT count(*) FROM gold) AS share,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM gold LEFT JOIN stations ON gold.station = stations.station
WHERE lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)
GROUP BY 1, 2
