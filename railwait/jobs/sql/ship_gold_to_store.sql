SELECT (SELECT (max(ingested_at) AT TIME ZONE 'UTC')::DATE FROM predictions) AS export_date,
       arrival_id, line_name, station, seconds
FROM predictions
WHERE seconds IS NOT NULL
