WITH RECURSIVE served AS (
    SELECT DISTINCT line_name, station FROM predictions SEMI JOIN stations USING (station)
    WHERE line_name IS NOT NULL
), changes AS (
    SELECT DISTINCT a.line_name, b.line_name AS other FROM served a JOIN served b USING (station)
), reach AS (
    SELECT line_name, min(station) AS first_station FROM served GROUP BY line_name
    UNION
    SELECT other, first_station FROM reach JOIN changes USING (line_name)
)
SELECT station, count(DISTINCT line_name) AS lines, min(first_station) AS component,
       count(*) OVER (PARTITION BY min(first_station)) AS component_stations
FROM served JOIN reach USING (line_name)
GROUP BY station
