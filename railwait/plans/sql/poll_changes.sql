WITH polls AS (
    SELECT line_name, ingested_at, list(DISTINCT (station, arrival_id)) AS items
    FROM predictions
    WHERE line_name IS NOT NULL AND station IS NOT NULL AND arrival_id IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT *, lag(ingested_at) OVER line AS previous_at, lag(items) OVER line AS earlier,
           len(list_intersect(items, earlier)) AS stayed
    FROM polls
    WINDOW line AS (PARTITION BY line_name ORDER BY ingested_at)
)
SELECT line_name, ingested_at, previous_at, len(items) - stayed AS appeared, stayed,
       len(earlier) - stayed AS vanished
FROM paired
WHERE epoch_us(ingested_at) - epoch_us(previous_at) <= 300000000
