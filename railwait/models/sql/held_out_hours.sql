SELECT line_name, station, date_trunc('hour', ingested_at) AS hour_start, count(*) AS arrivals,
       avg(seconds) / 60 AS actual_minutes
FROM predictions
WHERE line_name || station || seconds IS NOT NULL
  AND ingested_at::DATE >= (SELECT max(ingested_at)::DATE - 6 FROM predictions)
GROUP BY ALL
