WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
), timed AS (
    SELECT *, time_bucket(INTERVAL 2 MINUTE, consumed_at) AS cycle_start FROM gold
)
SELECT DISTINCT cycle_start, count(*) OVER (PARTITION BY cycle_start) AS new_arrivals,
       count(*) OVER so_far AS arrivals, count(DISTINCT station) OVER so_far AS stations,
       avg(seconds) OVER so_far / 60 AS avg_wait_min,
       min(seconds) OVER so_far / 60 AS next_train_min
FROM timed
WINDOW so_far AS (ORDER BY cycle_start)
