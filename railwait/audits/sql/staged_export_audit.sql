WITH lines AS (
    SELECT file_name, strlen(content) AS size_bytes, unnest(string_split(content, chr(10))) AS line
    FROM staged_files
    WHERE starts_with(file_name, 'transformed_') AND ends_with(file_name, '.json')
), judged AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) <> '' AS counts,
           CASE WHEN json_valid(line) THEN line::JSON END AS doc,
           json_type(doc, '$.seconds') IN ('BIGINT', 'UBIGINT')
               AND try_cast(doc ->> '$.seconds' AS BIGINT) IS NOT NULL AS fits
    FROM lines
)
SELECT file_name, size_bytes, count(*) FILTER (fits) AS good_lines,
       count(*) FILTER (counts) - good_lines AS bad_lines,
       CASE WHEN bad_lines > 0 THEN 'damaged' WHEN good_lines = 0 THEN 'empty' ELSE 'ok' END
           AS verdict
FROM judged
GROUP BY file_name, size_bytes
