WITH approaches AS (
    SELECT line_name, station, arrival_id,
           min(vehicle_id) AS vehicle_id, min(direction) AS direction,
           max(ingested_at) AS last_seen_at,
           first(seconds ORDER BY ingested_at DESC, seconds) AS last_seconds
    FROM predictions
    WHERE line_name IS NOT NULL AND station IS NOT NULL AND arrival_id IS NOT NULL
      AND seconds IS NOT NULL
    GROUP BY line_name, station, arrival_id
), arrivals AS (
    SELECT *, last_seen_at + to_seconds(last_seconds) AS arrived_at
    FROM approaches
    WHERE last_seconds BETWEEN 0 AND 119 AND vehicle_id IS NOT NULL AND direction IS NOT NULL
), legs AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER vehicle) AS micros
    FROM arrivals
    WINDOW vehicle AS (PARTITION BY line_name, vehicle_id, direction ORDER BY arrived_at)
), numbered AS (
    SELECT *, count(*) FILTER (micros > 600000000) OVER vehicle AS trip
    FROM legs
    WINDOW vehicle AS (PARTITION BY line_name, vehicle_id, direction ORDER BY arrived_at)
)
SELECT line_name, vehicle_id, direction, min(arrived_at) AS started_at, max(arrived_at) AS ended_at,
       first(station ORDER BY arrived_at, station) AS first_station,
       last(station ORDER BY arrived_at, station) AS last_station, count(*) AS stops
FROM numbered
GROUP BY line_name, vehicle_id, direction, trip
