WITH files AS (
    SELECT file_name, CASE WHEN json_valid(content) THEN content::JSON END AS doc
    FROM bronze_files
    WHERE ends_with(file_name, '.json')
)
SELECT file_name,
       CASE WHEN doc IS NULL THEN 'invalid'
            WHEN json_type(doc) = 'OBJECT' THEN 'object'
            WHEN json_type(doc) = 'ARRAY' THEN 'list'
            ELSE 'other' END AS kind,
       CASE kind WHEN 'object' THEN len(json_keys(doc))::INT
                 WHEN 'list' THEN json_array_length(doc)::INT END AS n_items,
       coalesce(json_keys(if(kind = 'list', doc -> '$[0]', doc)), [])[1:10] AS first_keys
FROM files
