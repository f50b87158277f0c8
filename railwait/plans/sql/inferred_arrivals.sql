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
)
SELECT line_name, station, arrival_id, arrived_at, first_seen_at, first_seconds, polls
FROM arrivals
