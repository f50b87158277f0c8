WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
)
SELECT station, count(*) AS arrivals, count(DISTINCT line_name) AS lines,
       avg(seconds) / 60 AS avg_minutes, min(seconds) AS min_seconds,
       list_sort(list(seconds))[(count(*) * 50 + 99) // 100] AS median_seconds,
       list_sort(list(seconds))[(count(*) * 90 + 99) // 100] AS p90_seconds,
       max(seconds) AS max_seconds
FROM gold
WHERE station IS NOT NULL
GROUP BY station
