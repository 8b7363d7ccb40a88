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
),
shape AS (
  SELECT file_path, regexp_replace(string_split(content, chr(10))[1], chr(13) || '$', '') AS header,
         CAST(len(list_filter(string_split(content, chr(10))[2:], lambda x: NOT regexp_matches(regexp_replace(x, chr(13) || '$', ''), '^\s*$'))) AS BIGINT) AS data_rows
  FROM track_type_files
),
problems AS (
  SELECT file_path, 'columns' AS problem, header, data_rows FROM shape WHERE string_split(header, ',') <> ['circuit_Id', 'track_type']
  UNION ALL
  SELECT file_path, 'empty', header, data_rows FROM shape WHERE data_rows = 0
),
dup_ids AS (SELECT circuit_id FROM kept WHERE circuit_id IS NOT NULL GROUP BY circuit_id HAVING count(*) > 1),
per_file AS (
  SELECT t.file_path,
         NOT EXISTS (SELECT 1 FROM problems p WHERE p.file_path = t.file_path) AS shape_ok,
         CAST((SELECT count(*) FROM kept k WHERE k.file_path = t.file_path AND k.circuit_id IN (SELECT circuit_id FROM dup_ids)) AS BIGINT) AS duplicate_lines,
         CAST((SELECT count(*) FILTER (WHERE k.circuit_id IS NULL OR regexp_matches(k.circuit_id, '^\s*$'))
                    + count(*) FILTER (WHERE k.track_type IS NULL OR regexp_matches(k.track_type, '^\s*$'))
               FROM kept k WHERE k.file_path = t.file_path) AS BIGINT) AS blank_values,
         CAST((SELECT count(*) FROM kept k WHERE k.file_path = t.file_path
               AND (k.track_type IS NULL OR k.track_type NOT IN ('street', 'permanent', 'hybrid'))) AS BIGINT) AS disallowed_types
  FROM track_type_files t
)
SELECT *, shape_ok AND duplicate_lines = 0 AND blank_values = 0 AND disallowed_types = 0 AS passed FROM per_file
