WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
), polls AS (
    SELECT line_name, ingested_at, avg(seconds) AS avg_seconds
    FROM gold
    WHERE line_name IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT poll.*, count(past.avg_seconds) AS history_polls,
           CASE WHEN history_polls >= 5 THEN avg(past.avg_seconds) END AS baseline_seconds,
           (poll.avg_seconds - baseline_seconds) / greatest(stddev_samp(past.avg_seconds), 1)
               AS z_score
    FROM polls poll
    LEFT JOIN polls past
      ON past.line_name = poll.line_name AND past.ingested_at < poll.ingested_at
     AND past.ingested_at >= poll.ingested_at - INTERVAL 3600 SECOND
    GROUP BY poll.line_name, poll.ingested_at, poll.avg_seconds
)
SELECT *, coalesce(abs(z_score) > 3, false) AS is_anomaly FROM compared
