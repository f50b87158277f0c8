WITH approaches AS (
    SELECT line_name, station, arrival_id, min(direction) AS direction,
           max(ingested_at) AS last_seen_at,
           first(seconds ORDER BY ingested_at DESC, seconds) AS last_seconds
    FROM predictions
    WHERE line_name IS NOT NULL AND station IS NOT NULL AND arrival_id IS NOT NULL
      AND seconds IS NOT NULL
    GROUP BY line_name, station, arrival_id
), polls AS (
    SELECT *, epoch_us(ingested_at) AS polled,
           polled - lag(polled) OVER (PARTITION BY line_name ORDER BY ingested_at) AS step
    FROM (SELECT DISTINCT line_name, ingested_at FROM predictions)
), spells AS (
    SELECT line_name, ingested_at AS last_seen_at,
           max(polled) FILTER (step IS NULL OR step > 300000000)
               OVER (PARTITION BY line_name ORDER BY ingested_at) AS watched_since
    FROM polls
), arrivals AS (
    SELECT *, epoch_us(last_seen_at) + last_seconds * 1000000 AS micros
    FROM approaches JOIN spells USING (line_name, last_seen_at)
    WHERE last_seconds BETWEEN 0 AND 119 AND direction IS NOT NULL
), gaps AS (
    SELECT *, lag(micros) OVER stop AS earlier, (micros - earlier) / 1e6 AS gap
    FROM arrivals
    WINDOW stop AS (PARTITION BY line_name, station, direction ORDER BY micros)
), stops AS (
    SELECT make_timestamp(micros)::DATE AS service_date, line_name, count(*) AS gaps,
           sum(gap) AS covered, sum(gap * gap) AS squares
    FROM gaps
    WHERE earlier >= watched_since
    GROUP BY service_date, line_name, station, direction
)
SELECT service_date, line_name, sum(gaps)::BIGINT AS gaps,
       sum(squares) / nullif(2 * sum(covered), 0) AS avg_wait_seconds,
       sum(covered * covered / gaps) / nullif(2 * sum(covered), 0) AS even_wait_seconds,
       round(abs(avg_wait_seconds - even_wait_seconds), 3) AS excess_wait_seconds
FROM stops
GROUP BY service_date, line_name
