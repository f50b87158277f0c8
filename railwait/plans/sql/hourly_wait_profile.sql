WITH readings AS (
    SELECT line_name, station, ingested_at AT TIME ZONE 'UTC' AS polled, min(seconds) AS seconds
    FROM predictions
    WHERE line_name IS NOT NULL AND station IS NOT NULL AND seconds >= 0
    GROUP BY ALL
)
SELECT line_name, isodow(polled) > 5 AS is_weekend, hour(polled)::INT AS hour_of_day,
       count(*) AS readings, avg(seconds) / 60 AS avg_next_minutes,
       max(seconds) / 60 AS max_next_minutes
FROM readings
GROUP BY ALL
