WITH RECURSIVE taken AS (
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
), busiest AS (
    SELECT station FROM taken GROUP BY station ORDER BY count(*) DESC, station LIMIT 1
), best(station, way) USING KEY (station) AS (
    SELECT station, [0, 0]::BIGINT[] FROM busiest
    UNION ALL
    SELECT to_station, min([best.way[1] + median_seconds, best.way[2] + 1]) AS offer
    FROM best
    JOIN segments ON from_station = best.station AND observations * 10 >= leaving
    LEFT JOIN recurring.best known ON known.station = to_station
    GROUP BY to_station, known.way
    HAVING known.way IS NULL OR offer < known.way
)
SELECT station, (SELECT station FROM busiest) AS hub, way[1] AS travel_seconds, way[2]::INT AS hops
FROM best
