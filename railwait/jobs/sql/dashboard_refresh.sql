WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
), located AS (
    SELECT * FROM stations WHERE NOT isnan(lat) AND NOT isnan(lon)
), binned AS (
    SELECT min(seconds) OVER ()::HUGEINT AS lo, max(seconds) OVER () - lo AS span,
           CASE WHEN span = 0 THEN 0 ELSE least(30 * (seconds - lo) // span, 29) END::INT AS bin
    FROM gold
), named AS (
    SELECT station, count(*) AS arrivals, avg(seconds) AS mean
    FROM gold
    WHERE station IS NOT NULL
    GROUP BY station
)
SELECT 'kpi' AS panel, 'arrivals' AS item, count(*)::DOUBLE AS value FROM gold
UNION ALL SELECT 'kpi', 'stations', count(*) FROM named
UNION ALL SELECT 'kpi', 'avg_wait_min', avg(seconds) / 60 FROM gold
UNION ALL SELECT 'kpi', 'next_train_min', min(seconds) / 60 FROM gold
UNION ALL SELECT 'heatmap', station, arrivals FROM named JOIN located USING (station)
UNION ALL SELECT 'histogram', bin::VARCHAR, count(*) FROM binned GROUP BY bin
UNION ALL (SELECT 'busiest', station, arrivals FROM named ORDER BY arrivals DESC, station LIMIT 10)
UNION ALL (SELECT 'shortest', station, mean / 60 FROM named ORDER BY mean, station LIMIT 10)
UNION ALL (
    SELECT 'next', row_number() OVER (ORDER BY seconds)::VARCHAR AS place, seconds / 60
    FROM gold
    QUALIFY place::INT <= 10
)
UNION ALL
SELECT 'map', CASE WHEN seconds < 120 THEN 'red' WHEN seconds < 300 THEN 'orange' ELSE 'green' END,
       count(*)
FROM gold JOIN located USING (station)
GROUP BY 2
