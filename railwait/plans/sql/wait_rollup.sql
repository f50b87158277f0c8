WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
)
SELECT CASE grouping(line_name, station) WHEN 0 THEN 'station' WHEN 1 THEN 'line' ELSE 'network' END
           AS level,
       line_name, station, count(*) AS arrivals,
       avg(seconds) / 60 AS avg_minutes, min(seconds) / 60 AS min_minutes,
       count(*) FILTER (seconds < 120) AS red,
       count(*) FILTER (seconds BETWEEN 120 AND 299) AS orange,
       count(*) FILTER (seconds >= 300) AS green
FROM gold
GROUP BY ROLLUP (line_name, station)
HAVING count(*) > 0
