WITH d AS (
  SELECT DISTINCT ON (file_path, load_date_time) races.raceId AS race_id, file_path, load_date_time FROM race_payloads
)
SELECT race_id, CAST(count(*) AS BIGINT) AS loads, min(load_date_time) AS first_load, max(load_date_time) AS last_load,
       count(*) / (SELECT count(*) FROM d) AS share
FROM d GROUP BY race_id
