WITH raw_lines AS (
  SELECT f.file_path, f.modification_time, CAST(g.n AS INTEGER) AS line_number,
         regexp_replace(string_split(f.content, chr(10))[g.n], chr(13) || '$', '') AS line,
         regexp_replace(string_split(f.content, chr(10))[1], chr(13) || '$', '') AS header
  FROM track_type_files f, LATERAL (SELECT unnest(range(2, len(string_split(f.content, chr(10))) + 1)) AS n) g
),
fields AS (
  SELECT *,
         list_transform(regexp_extract_all(header || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                        lambda x: CASE WHEN regexp_matches(x, '^".*"$') THEN replace(x[2:-2], '""', '"') ELSE x END) AS hf,
         list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                        lambda x: CASE WHEN regexp_matches(x, '^".*"$') THEN replace(x[2:-2], '""', '"') ELSE x END) AS lf
  FROM raw_lines WHERE NOT regexp_matches(line, '^\s*$')
),
kept AS (
  SELECT file_path, line_number,
         lf[list_position(hf, 'circuit_Id')] AS circuit_id, lf[list_position(hf, 'track_type')] AS track_type
  FROM fields WHERE list_position(hf, 'circuit_Id') > 0 AND list_position(hf, 'track_type') > 0
)
SELECT file_path, line_number, circuit_id, track_type FROM kept
WHERE track_type IS NULL OR track_type NOT IN ('street', 'permanent', 'hybrid')
