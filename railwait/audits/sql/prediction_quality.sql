SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS service_date, line_name, count(*) AS records,
       count(*) - count(seconds) AS null_waits, count(*) - count(p.station) AS null_stations,
       count(*) - count(arrival_id) AS null_ids, count(*) FILTER (seconds < 0) AS negative_waits,
       count(p.station) - count(s.station) AS unlisted_stations,
       count(*) - count(DISTINCT (ingested_at, batch_index, arrival_id, p.station, seconds))
           AS duplicates
FROM predictions p LEFT JOIN stations s ON p.station = s.station
GROUP BY ALL
