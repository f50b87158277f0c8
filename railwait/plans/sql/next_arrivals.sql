WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
)
SELECT row_number() OVER (ORDER BY seconds, station, line_name)::INT AS position,
       station, line_name, round_even(seconds / 60 * 10, 0) / 10 AS minutes
FROM gold
QUALIFY position <= 10
