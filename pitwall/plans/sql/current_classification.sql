WITH loads AS (
  SELECT races.raceId AS race_id, file_path, load_date_time, max(file_modification_time) AS fmt
  FROM race_payloads WHERE races.raceId IS NOT NULL GROUP BY ALL
),
latest AS (
  SELECT race_id, arg_max(file_path, (load_date_time, fmt, file_path)) AS latest_file_path,
         max(load_date_time) AS latest_load_date_time
  FROM loads GROUP BY race_id
),
chosen AS (
  SELECT DISTINCT ON (p.races.raceId) p.races.raceId AS race_id, p.file_path, p.races.results AS results
  FROM race_payloads p JOIN latest l
    ON p.races.raceId = l.race_id AND p.file_path = l.latest_file_path AND p.load_date_time = l.latest_load_date_time
),
cc AS (
  SELECT race_id, CAST(i AS INTEGER) AS result_index, results[i + 1].driver.driverId AS driver_id,
         results[i + 1].team.teamId AS team_id, results[i + 1].position AS position,
         CASE WHEN regexp_matches(results[i + 1].position, '^[+-]?[0-9]+$') THEN TRY_CAST(results[i + 1].position AS INTEGER) END AS position_int,
         CAST(results[i + 1].points AS DOUBLE) AS points, file_path
  FROM (SELECT *, unnest(range(len(results))) AS i FROM chosen)
)
SELECT * FROM cc
