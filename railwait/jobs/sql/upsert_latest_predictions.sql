SELECT line_name, station, arrival_id, ingested_at, seconds,
       min(ingested_at) OVER approach AS first_seen_at
FROM predictions
WHERE COLUMNS(['line_name', 'station', 'arrival_id', 'seconds']) IS NOT NULL
WINDOW approach AS (PARTITION BY line_name, station, arrival_id)
QUALIFY row_number() OVER (approach ORDER BY ingested_at DESC, seconds) = 1
