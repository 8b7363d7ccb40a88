WITH f AS (
  SELECT races.raceId AS race_id, file_path, load_date_time, max(file_modification_time) AS fmt
  FROM race_payloads WHERE races.raceId IS NOT NULL GROUP BY ALL
),
top AS (
  SELECT *, max(load_date_time) OVER (PARTITION BY race_id) AS newest FROM f
)
SELECT race_id, load_date_time, CAST(count(*) AS BIGINT) AS tied_files,
       arg_max(file_path, (fmt, file_path)) AS winner_file_path
FROM top WHERE load_date_time = newest GROUP BY race_id, load_date_time HAVING count(*) >= 2
