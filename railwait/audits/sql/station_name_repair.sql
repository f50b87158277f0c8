WITH unlisted AS (
    SELECT station, count(*) AS records FROM predictions ANTI JOIN stations USING (station)
    WHERE station IS NOT NULL
    GROUP BY station
), normal AS (
    SELECT station, regexp_replace(trim(lower(nfc_normalize(station)), ' '), ' +', ' ', 'g') AS name
    FROM (SELECT station FROM unlisted UNION SELECT station FROM stations)
), alphabet AS (
    -- DuckDB counts edits in bytes, so each of up to 127 letters in use gets a one-byte code.
    SELECT string_agg(letter, '' ORDER BY code) AS letters,
           string_agg(chr(code), '' ORDER BY code) AS codes
    FROM (
        SELECT letter, row_number() OVER (ORDER BY letter)::INT AS code
        FROM (SELECT DISTINCT unnest(regexp_extract_all(name, '(?s).')) AS letter FROM normal)
    )
), coded AS (
    SELECT station, translate(name, letters, codes) AS name FROM normal, alphabet
), closest AS (
    SELECT wrong.station, listed.station AS suggestion,
           levenshtein(wrong.name, listed.name)::INT AS distance
    FROM (coded SEMI JOIN unlisted USING (station)) wrong
    JOIN (coded SEMI JOIN stations USING (station)) listed
      ON abs(strlen(wrong.name) - strlen(listed.name)) <= 2
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY wrong.station ORDER BY distance, suggestion) = 1
)
SELECT station, records, suggestion, distance FROM unlisted LEFT JOIN closest USING (station)
