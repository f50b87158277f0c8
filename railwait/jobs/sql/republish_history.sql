SELECT arrival_id, line_name, station, seconds,
       strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS ingested_at, batch_index,
       (arrival_id IS NULL)::INT + (line_name IS NULL)::INT + (station IS NULL)::INT
           + (seconds IS NULL)::INT AS null_fields
FROM predictions
