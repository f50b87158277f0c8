WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
), located AS (
    SELECT * FROM stations WHERE NOT isnan(lat) AND NOT isnan(lon)
), totals AS (
    SELECT if(grouping(station) = 1, 'network', 'station') AS scope, station, count(*) AS arrivals,
           count(lat) AS located_arrivals, avg(seconds) AS mean, min(seconds) AS least_seconds
    FROM gold LEFT JOIN located USING (station)
    GROUP BY ROLLUP (station)
    HAVING count(*) > 0 AND (grouping(station) = 1 OR station IS NOT NULL)
)
SELECT scope, station, arrivals, located_arrivals, mean / 60 AS avg_wait_min,
       least_seconds / 60 AS next_train_min,
       CASE scope WHEN 'station' THEN row_number() OVER busy END::INT AS busy_rank,
       CASE scope WHEN 'station' THEN row_number() OVER quick END::INT AS wait_rank
FROM totals
WINDOW busy AS (PARTITION BY scope ORDER BY arrivals DESC, station),
       quick AS (PARTITION BY scope ORDER BY mean, station)
