WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
)
SELECT arrival_id, line_name, station, seconds, seconds / 60 AS minutes, lat, lon
FROM gold LEFT JOIN stations USING (station)
