WITH h AS (
  SELECT file_path, modification_time,
         regexp_replace(string_split(content, chr(10))[1], chr(13) || '$', '') AS header
  FROM track_type_files
)
SELECT file_path, modification_time, header FROM h
WHERE header IS NULL OR header <> 'circuit_Id,track_type'
