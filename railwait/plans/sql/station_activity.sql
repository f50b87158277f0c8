WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
), located AS (
    SELECT * FROM stations WHERE NOT isnan(lat) AND NOT isnan(lon)
)
SELECT station, lat, lon, count(*) AS arrivals, station || '<br>Arrivals: ' || count(*) AS label
FROM gold JOIN located USING (station)
GROUP BY station, lat, lon
