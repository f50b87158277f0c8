WITH approaches AS (
    SELECT line_name, station, arrival_id, min(vehicle_id) AS vehicle_id,
           max(ingested_at) AS last_seen_at,
           first(seconds ORDER BY ingested_at DESC, seconds NULLS LAST) AS last_seconds
    FROM predictions
    WHERE line_name IS NOT NULL AND station IS NOT NULL AND arrival_id IS NOT NULL
    GROUP BY line_name, station, arrival_id
), polls AS (
    SELECT line_name, ingested_at AS last_seen_at,
           lead(ingested_at) OVER (PARTITION BY line_name ORDER BY ingested_at) AS missed_at
    FROM (SELECT DISTINCT line_name, ingested_at FROM predictions)
)
SELECT line_name, station, arrival_id, last_seen_at, last_seconds, missed_at
FROM approaches AS train JOIN polls USING (line_name, last_seen_at)
WHERE last_seconds >= 120
  AND epoch_us(missed_at) - epoch_us(last_seen_at) <= 300000000
  AND (epoch_us(missed_at) - epoch_us(last_seen_at)) / 1e6 < last_seconds
  AND NOT EXISTS (
      FROM predictions AS later
      WHERE later.arrival_id = train.arrival_id AND later.ingested_at > train.last_seen_at
        AND coalesce(later.line_name = train.line_name, true)
  )
  AND NOT EXISTS (
      FROM predictions AS nameless
      WHERE nameless.arrival_id IS NULL AND nameless.ingested_at = missed_at
        AND nameless.line_name = train.line_name AND nameless.station = train.station
        AND (nameless.vehicle_id IS NULL OR nameless.vehicle_id = train.vehicle_id)
  )
