SELECT layer, row_number() OVER (PARTITION BY layer ORDER BY file_path)::INT AS position, file_path,
       string_split(file_path, '/')[-1] AS file_name, size_bytes
FROM lake_files
QUALIFY position <= 5
