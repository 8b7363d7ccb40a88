WITH loads AS (
  SELECT races.raceId AS race_id, file_path, load_date_time, max(file_modification_time) AS fmt
  FROM race_payloads WHERE races.raceId IS NOT NULL GROUP BY ALL
)
SELECT race_id, arg_max(file_path, (load_date_time, fmt, file_path)) AS latest_file_path,
       max(load_date_time) AS latest_load_date_time, CAST(count(*) AS BIGINT) AS loads
FROM loads GROUP BY race_id
