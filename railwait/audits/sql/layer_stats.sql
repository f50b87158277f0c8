WITH listing AS (
    SELECT layer, size_bytes FROM lake_files
    UNION ALL
    SELECT unnest(['bronze', 'gold', 'staging']), NULL
)
SELECT layer, count(size_bytes) > 0 AS present, count(size_bytes) AS files,
       count(*) FILTER (size_bytes = 0) AS empty_files,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       format('{:,} bytes', total_bytes) AS bytes_text,
       printf('%.2f MB', total_bytes / 1048576) AS size_text
FROM listing
GROUP BY layer
