WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
)
SELECT line_name, station, ingested_at AS as_of, seconds, arrival_id,
       CASE WHEN seconds < 120 THEN 'red' WHEN seconds < 300 THEN 'orange' ELSE 'green' END
           AS color
FROM gold
WHERE line_name IS NOT NULL AND station IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY line_name, station ORDER BY ingested_at DESC, seconds, arrival_id NULLS LAST
) = 1
