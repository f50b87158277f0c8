WITH raw AS (
    SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS doc
    FROM bronze_files
    WHERE starts_with(file_name, 'arrivals_raw_') AND ends_with(file_name, '.json')
), listed AS (
    SELECT *, if(json_type(doc) = 'ARRAY', doc -> '$[*]', [doc]) AS items FROM raw
), records AS (
    SELECT *, unnest(items) AS record, unnest(range(len(items)))::INT AS element_index FROM listed
), objects AS (
    SELECT modified_at, record FROM records WHERE json_type(record) = 'OBJECT'
), fields AS (
    SELECT modified_at, member.key AS field,
           CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float'
                            WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                            ELSE lower(member.type) END AS json_type
    FROM objects, json_each(record) member
)
SELECT field, json_type, count(*) AS records, count(*) / (SELECT count(*) FROM objects) AS share,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen,
       count(*) FILTER (json_type <> 'null') OVER (PARTITION BY field) > 1 AS mixed
FROM fields
GROUP BY field, json_type
