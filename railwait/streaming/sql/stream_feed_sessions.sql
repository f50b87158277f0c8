WITH spaced AS (
    SELECT line_name, ingested_at, count(*) AS size,
           epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER line) AS pause
    FROM predictions
    WHERE line_name IS NOT NULL
    GROUP BY line_name, ingested_at
    WINDOW line AS (PARTITION BY line_name ORDER BY ingested_at)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 300000000) OVER line AS spell
    FROM spaced
    WINDOW line AS (PARTITION BY line_name ORDER BY ingested_at)
)
SELECT line_name, min(ingested_at) AS started_at, max(ingested_at) AS ended_at, count(*) AS polls,
       sum(size)::BIGINT AS records
FROM numbered
GROUP BY line_name, spell
