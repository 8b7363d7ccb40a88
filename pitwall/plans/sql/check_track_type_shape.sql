WITH shape AS (
  SELECT file_path, regexp_replace(string_split(content, chr(10))[1], chr(13) || '$', '') AS header,
         CAST(len(list_filter(string_split(content, chr(10))[2:], lambda x: NOT regexp_matches(regexp_replace(x, chr(13) || '$', ''), '^\s*$'))) AS BIGINT) AS data_rows
  FROM track_type_files
),
problems AS (
  SELECT file_path, 'columns' AS problem, header, data_rows FROM shape WHERE string_split(header, ',') <> ['circuit_Id', 'track_type']
  UNION ALL
  SELECT file_path, 'empty', header, data_rows FROM shape WHERE data_rows = 0
)
SELECT * FROM problems
