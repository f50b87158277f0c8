WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
)
SELECT station, count(*) AS arrivals, avg(seconds) AS avg_seconds
FROM gold
WHERE station IS NOT NULL
GROUP BY station
