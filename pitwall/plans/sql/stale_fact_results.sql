WITH r AS (
  SELECT TRY_CAST(p.season AS INTEGER) AS season_year, p.races.raceId AS race_id,
         p.races.results[i + 1].driver.driverId AS driver_id, p.races.results[i + 1].team.teamId AS team_id,
         p.races.circuit[1].circuitId AS circuit_id, p.races.raceName AS race_name,
         CASE WHEN regexp_matches(p.races.round, '^[+-]?[0-9]+$') THEN TRY_CAST(p.races.round AS INTEGER) END AS race_round,
         CASE WHEN regexp_matches(p.races.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(p.races.date AS DATE) END AS race_date,
         p.races.time AS race_time,
         p.races.results[i + 1].grid AS driver_race_grid_position,
         p.races.results[i + 1].position AS driver_race_final_position,
         CAST(p.races.results[i + 1].points AS FLOAT) AS driver_race_points,
         p.races.results[i + 1].fastLap AS driver_race_fast_lap,
         p.races.results[i + 1].time AS driver_race_gap_with_win_time,
         CAST(i AS INTEGER) AS result_index, p.load_date_time, p.file_path, p.file_modification_time
  FROM (SELECT *, unnest(range(len(races.results))) AS i FROM race_payloads) p
),
fact AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY race_id, driver_id ORDER BY load_date_time DESC NULLS LAST,
           file_modification_time DESC NULLS LAST, file_path DESC NULLS LAST, result_index DESC NULLS LAST) AS rn
    FROM r) WHERE rn = 1
),
f AS (
  SELECT *, CASE WHEN regexp_matches(driver_race_final_position, '^[+-]?[0-9]+$')
                 THEN TRY_CAST(driver_race_final_position AS INTEGER) END AS pos
  FROM fact
),
loads AS (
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
SELECT f.race_id, f.driver_id, f.load_date_time AS refreshed_at, l.latest_file_path
FROM fact f LEFT JOIN latest l ON f.race_id = l.race_id
WHERE f.race_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cc WHERE cc.race_id = f.race_id AND cc.driver_id = f.driver_id)
