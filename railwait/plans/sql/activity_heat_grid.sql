WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
), zoomed AS (
    SELECT *, unnest([16, 64, 256]) AS cells_per_degree
    FROM gold JOIN stations USING (station)
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y,
       floor(lon * cells_per_degree)::INT AS cell_x, count(*) AS arrivals,
       count(DISTINCT station) AS stations, avg(seconds) / 60 AS avg_minutes
FROM zoomed
GROUP BY ALL
