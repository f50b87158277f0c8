WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
), timely AS (
    SELECT *, unnest([0, 2, 4, 6, 8]) AS minutes_back
    FROM gold
    WHERE epoch_us(consumed_at) - epoch_us(ingested_at) <= 600000000
)
SELECT time_bucket(INTERVAL 2 MINUTE, ingested_at) - to_minutes(minutes_back) AS window_start,
       line_name, count(*) AS arrivals, avg(seconds) / 60 AS avg_wait_min,
       min(seconds) / 60 AS next_train_min
FROM timely
GROUP BY ALL
