WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
), ranked AS (
    SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS service_date, station, count(*) AS arrivals,
           row_number() OVER (PARTITION BY service_date ORDER BY count(*) DESC, station)::INT AS place,
           dense_rank() OVER (ORDER BY service_date) AS day_number
    FROM gold
    WHERE station IS NOT NULL
    GROUP BY service_date, station
)
SELECT today.service_date, today.place AS position, today.station, today.arrivals,
       earlier.place AS previous_position
FROM ranked today
LEFT JOIN ranked earlier
  ON earlier.station = today.station AND earlier.day_number = today.day_number - 1
WHERE today.place <= 10
