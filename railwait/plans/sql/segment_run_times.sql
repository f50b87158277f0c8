WITH taken AS (
    SELECT * FROM predictions SEMI JOIN stations USING (station)
    WHERE line_name IS NOT NULL AND vehicle_id IS NOT NULL AND seconds IS NOT NULL
), observed AS (
    SELECT line_name, station AS from_station, lead(station) OVER ahead AS to_station,
           lead(min(seconds)) OVER ahead - min(seconds) AS duration
    FROM taken
    GROUP BY line_name, vehicle_id, ingested_at, station
    WINDOW ahead AS (PARTITION BY line_name, vehicle_id, ingested_at ORDER BY min(seconds), station)
), segments AS (
    SELECT line_name, from_station, to_station, count(*) AS observations,
           sum(count(*)) OVER (PARTITION BY line_name, from_station) AS leaving,
           quantile_disc(duration, 0.5) AS median_seconds
    FROM observed
    WHERE to_station IS NOT NULL
    GROUP BY line_name, from_station, to_station
)
SELECT line_name, from_station, to_station, observations, observations / leaving AS share,
       median_seconds
FROM segments
