WITH newest AS (
    SELECT * FROM predictions
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY line_name)
), trains AS (
    SELECT line_name, station, arrival_id, min(seconds) AS seconds, ingested_at AS as_of
    FROM newest
    WHERE COLUMNS(['line_name', 'station', 'arrival_id', 'seconds']) IS NOT NULL
    GROUP BY ALL
)
SELECT line_name, station,
       row_number() OVER (PARTITION BY line_name, station ORDER BY seconds, arrival_id)::INT
           AS position,
       arrival_id, seconds, as_of
FROM trains
QUALIFY position <= 3
