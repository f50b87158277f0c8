WITH hours AS (
    SELECT time_bucket(INTERVAL 60 MINUTE, ingested_at) AS hour_start, count(*) AS records,
           list_sort(list((epoch_us(consumed_at) - epoch_us(ingested_at)) / 1e6)) AS delays
    FROM predictions
    GROUP BY ALL
)
SELECT hour_start, records, len([delay FOR delay IN delays IF delay > 120]) AS late_records,
       delays[(records * 50 + 99) // 100] AS median_delay,
       delays[(records * 99 + 99) // 100] AS p99_delay, delays[-1] AS max_delay
FROM hours
