WITH readings AS (
    SELECT line_name, station, arrival_id, ingested_at, min(seconds) AS seconds,
           min(direction) AS direction
    FROM predictions
    WHERE COLUMNS(['line_name', 'station', 'arrival_id', 'seconds']) IS NOT NULL
    GROUP BY ALL
), arrivals AS (
    SELECT line_name, station, arrival_id, min(direction) AS direction, count(*) AS polls,
           min(ingested_at) AS first_seen_at, arg_min(seconds, ingested_at) AS first_seconds,
           max(ingested_at) AS last_seen_at, arg_max(seconds, ingested_at) AS last_seconds,
           CASE WHEN last_seconds BETWEEN 0 AND 119
                THEN last_seen_at + to_seconds(last_seconds) END AS arrived_at
    FROM readings
    GROUP BY line_name, station, arrival_id
    HAVING last_seconds BETWEEN 0 AND 119
), waits AS (
    SELECT own.station, own.line_name,
           (epoch_us(min(other.arrived_at)) - epoch_us(own.arrived_at)) / 1e6 AS wait
    FROM arrivals own
    LEFT JOIN arrivals other
      ON other.station = own.station AND other.line_name <> own.line_name
     AND other.arrived_at BETWEEN own.arrived_at AND own.arrived_at + INTERVAL 1800 SECOND
    GROUP BY own.station, own.line_name, own.arrival_id, own.arrived_at
)
SELECT station, line_name, count(*) AS arrivals, count(wait) AS connected,
       avg(wait) AS avg_wait_seconds
FROM waits
GROUP BY station, line_name
QUALIFY count(*) OVER (PARTITION BY station) > 1
