WITH readings AS (
    SELECT line_name, station, arrival_id, ingested_at, min(seconds) AS seconds,
           min(direction) AS direction
    FROM predictions
    WHERE COLUMNS(['line_name', 'station', 'arrival_id', 'seconds']) IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, row_number() OVER approach AS step, lag(ingested_at) OVER approach AS previous_at,
           lag(seconds) OVER approach AS previous_seconds
    FROM readings
    WINDOW approach AS (PARTITION BY line_name, station, arrival_id ORDER BY ingested_at)
), stalled AS (
    SELECT *, step - row_number() OVER approach AS spell
    FROM steps
    WHERE epoch_us(ingested_at) - epoch_us(previous_at) BETWEEN 60000000 AND 300000000
      AND previous_seconds::HUGEINT - seconds < 30
    WINDOW approach AS (PARTITION BY line_name, station, arrival_id ORDER BY step)
)
SELECT line_name, station, arrival_id, min(previous_at) AS stalled_from,
       max(ingested_at) AS stalled_until, count(*) AS steps,
       arg_min(previous_seconds, step) AS seconds_at_start
FROM stalled
GROUP BY line_name, station, arrival_id, spell
