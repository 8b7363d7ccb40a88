WITH c AS (
  SELECT file_path,
         coalesce(json_valid(body), false) AS parses,
         CASE WHEN coalesce(json_valid(body), false) THEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' ELSE false END AS is_object,
         CAST(len(list_filter(regexp_split_to_array(body, '\r\n|\r|\n'), lambda x: regexp_matches(x, '\S'))) AS INTEGER) AS line_count,
         ends_with(file_path, '.json') AS json_name
  FROM landing_files
)
SELECT file_path, parses, is_object, line_count,
       json_name AND is_object AND line_count = 1 AS accepted,
       CASE WHEN NOT json_name THEN 'not_json_file' WHEN NOT parses THEN 'not_json'
            WHEN NOT is_object THEN 'not_object' WHEN line_count <> 1 THEN 'multi_line' END AS reason
FROM c
