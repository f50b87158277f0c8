WITH gold AS (
    SELECT * FROM predictions WHERE seconds IS NOT NULL
), located AS (
    SELECT * FROM stations WHERE NOT isnan(lat) AND NOT isnan(lon)
)
SELECT station, seconds, lat, lon, greatest(10, least(50, 50 - 2 * (seconds / 60))) AS size,
       CASE WHEN seconds < 120 THEN 'red' WHEN seconds < 300 THEN 'orange' ELSE 'green' END
           AS color,
       CASE color WHEN 'red' THEN '< 2 min' WHEN 'orange' THEN '2-5 min' ELSE '> 5 min' END AS band,
       printf('%s<br>%s%.1f min', station, if(seconds < 0, '-', ''),
              abs(round_even(seconds / 60 * 10, 0) / 10)) AS label
FROM gold JOIN located USING (station)
