WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
)
SELECT count(*) AS arrivals, count(DISTINCT station) AS stations,
       avg(seconds) / 60 AS avg_wait_min, min(seconds) / 60 AS next_train_min,
       printf('%.1f min', avg_wait_min) AS avg_wait_text,
       printf('%.1f min', next_train_min) AS next_train_text,
       format('{:,}', count(*)) AS records_text
FROM gold
