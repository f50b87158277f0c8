WITH readings AS (
    SELECT line_name, station, arrival_id, ingested_at, min(seconds) AS seconds
    FROM predictions
    WHERE line_name || station || arrival_id || seconds IS NOT NULL
    GROUP BY ALL
), ends AS (
    SELECT line_name, station, arrival_id, max(ingested_at) AS last_at,
           arg_max(seconds, ingested_at) AS last_seconds
    FROM readings GROUP BY ALL
)
SELECT *, (epoch_us(last_at) - epoch_us(ingested_at)) / 1e6 + last_seconds AS actual_seconds,
       epoch_us(last_at) - epoch_us(ingested_at) > (seconds - last_seconds + 60) * 1000000
           AS is_late,
       last_at::DATE < (SELECT max(ingested_at)::DATE - 6 FROM predictions) AS is_training
FROM readings JOIN ends USING (line_name, station, arrival_id)
WHERE last_seconds BETWEEN 0 AND 119 AND ingested_at < last_at AND seconds >= 0
