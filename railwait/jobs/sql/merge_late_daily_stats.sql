WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
)
SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS service_date, line_name, station,
       count(*) AS arrivals, avg(seconds) / 60 AS avg_minutes, min(seconds) AS min_seconds,
       count(*) FILTER (
           (consumed_at AT TIME ZONE 'UTC')::DATE > (ingested_at AT TIME ZONE 'UTC')::DATE
       ) AS late_arrivals
FROM gold
GROUP BY ALL
