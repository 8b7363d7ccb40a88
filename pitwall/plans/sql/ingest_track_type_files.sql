WITH lines AS (
  SELECT f.file_path, f.modification_time, CAST(g.n AS INTEGER) AS line_number,
         regexp_replace(string_split(f.content, chr(10))[g.n], chr(13) || '$', '') AS line,
         regexp_replace(string_split(f.content, chr(10))[1], chr(13) || '$', '') AS header
  FROM track_type_files f, LATERAL (SELECT unnest(range(2, len(string_split(f.content, chr(10))) + 1)) AS n) g
),
rows AS (
  SELECT nullif(string_split(line, ',')[1], '') AS circuit_id, nullif(string_split(line, ',')[2], '') AS track_type,
         modification_time AS load_date_time, file_path, line_number
  FROM lines WHERE header = 'circuit_Id,track_type' AND NOT regexp_matches(line, '^\s*$')
),
latest_track AS (
  SELECT circuit_id, track_type, load_date_time, file_path FROM (
    SELECT *, row_number() OVER (PARTITION BY circuit_id ORDER BY load_date_time DESC NULLS LAST, file_path DESC NULLS LAST,
           line_number DESC NULLS LAST) AS rn FROM rows) WHERE rn = 1
)
SELECT circuit_id, track_type, load_date_time, file_path FROM rows
