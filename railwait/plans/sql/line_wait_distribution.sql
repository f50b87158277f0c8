WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
), binned AS (
    SELECT line_name, seconds // 60 - (seconds % 60 < 0)::INT AS wait_minute FROM gold
)
SELECT line_name, wait_minute, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER line AS share,
       sum(count(*)) OVER (line ORDER BY wait_minute) / sum(count(*)) OVER line AS cumulative_share
FROM binned
GROUP BY line_name, wait_minute
WINDOW line AS (PARTITION BY line_name)
