WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
), binned AS (
    SELECT line_name, seconds // 60 - (seconds % 60 < 0)::INT AS wait_minute FROM gold
)
SELECT wait_minute AS bin, wait_minute::DOUBLE AS lo_minutes, wait_minute::DOUBLE + 1 AS hi_minutes,
       count(*) AS arrivals
FROM binned
GROUP BY wait_minute
