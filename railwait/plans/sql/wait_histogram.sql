WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
), binned AS (
    SELECT min(seconds) OVER ()::HUGEINT AS lo, max(seconds) OVER () - lo AS span,
           CASE WHEN span = 0 THEN 0 ELSE least(30 * (seconds - lo) // span, 29) END::INT AS bin
    FROM gold
)
SELECT bin, (lo + bin * span / 30) / 60 AS lo_minutes,
       (lo + (bin + 1) * span / 30) / 60 AS hi_minutes, count(*) AS arrivals
FROM binned
GROUP BY bin, lo, span
