WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
)
SELECT row_number() OVER (ORDER BY count(*) DESC, station)::INT AS position, station,
       count(*) AS arrivals
FROM gold
WHERE station IS NOT NULL
GROUP BY station
QUALIFY position <= 10
