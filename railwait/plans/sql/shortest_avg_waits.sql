WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
)
SELECT row_number() OVER (ORDER BY avg(seconds), station)::INT AS position, station,
       round_even(avg(seconds) / 60 * 10, 0) / 10 AS avg_minutes
FROM gold
WHERE station IS NOT NULL
GROUP BY station
QUALIFY position <= 10
