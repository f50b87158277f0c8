WITH RECURSIVE gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
), active AS (
    SELECT station, radians(lat) AS y, radians(lon) AS x, count(*) AS arrivals
    FROM gold JOIN stations USING (station)
    WHERE isfinite(lat) AND isfinite(lon)
    GROUP BY ALL
), near AS (
    SELECT a.station, b.station AS other
    FROM active a JOIN active b
      ON sin((a.y - b.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ** 2
         <= sin(1000 / (2 * 6371000)) ** 2
), reach AS (
    SELECT station, station AS other FROM active
    UNION
    SELECT reach.station, near.other FROM reach JOIN near ON reach.other = near.station
), named AS (
    SELECT station, min(other) AS hotspot FROM reach GROUP BY station
)
SELECT station, arrivals, hotspot, count(*) OVER (PARTITION BY hotspot) AS hotspot_stations,
       sum(arrivals) OVER (PARTITION BY hotspot)::BIGINT AS hotspot_arrivals
FROM active JOIN named USING (station)
