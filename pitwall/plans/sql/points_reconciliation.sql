WITH ts AS (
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
tm AS (
  SELECT p.races.results[i + 1].team AS t,
         CASE WHEN regexp_matches(p.races.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(p.races.date AS DATE) END AS race_date,
         CAST(i AS INTEGER) AS result_index, p.load_date_time, p.file_path, p.file_modification_time
  FROM (SELECT *, unnest(range(len(races.results))) AS i FROM race_payloads) p
),
dim_teams AS (
  SELECT t.teamId AS team_id, t.teamName AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY t.teamId ORDER BY race_date DESC NULLS LAST, load_date_time DESC NULLS LAST,
           file_modification_time DESC NULLS LAST, file_path DESC NULLS LAST, result_index DESC NULLS LAST) AS rn
    FROM tm) WHERE rn = 1
)
SELECT f.team_id, t.name AS team_name,
       CAST(count(DISTINCT f.race_id) AS BIGINT) AS races_entered,
       CAST(count(*) FILTER (WHERE pos = 1) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE pos <= 3) AS BIGINT) AS podiums,
       sum(CAST(f.driver_race_points AS DOUBLE)) AS total_points,
       CAST(count(DISTINCT f.driver_id) AS BIGINT) AS drivers_used,
       current_timestamp AS refreshed_at
FROM f JOIN dim_teams t ON f.team_id = t.team_id
GROUP BY f.team_id, t.name
),
ds AS (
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
drv AS (
  SELECT p.races.results[i + 1].driver AS d,
         CASE WHEN regexp_matches(p.races.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(p.races.date AS DATE) END AS race_date,
         CAST(i AS INTEGER) AS result_index, p.load_date_time, p.file_path, p.file_modification_time
  FROM (SELECT *, unnest(range(len(races.results))) AS i FROM race_payloads) p
),
dim_drivers AS (
  SELECT d.driverId AS driver_id, d.name AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY d.driverId ORDER BY race_date DESC NULLS LAST, load_date_time DESC NULLS LAST,
           file_modification_time DESC NULLS LAST, file_path DESC NULLS LAST, result_index DESC NULLS LAST) AS rn
    FROM drv) WHERE rn = 1
),
tm AS (
  SELECT p.races.results[i + 1].team AS t,
         CASE WHEN regexp_matches(p.races.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(p.races.date AS DATE) END AS race_date,
         CAST(i AS INTEGER) AS result_index, p.load_date_time, p.file_path, p.file_modification_time
  FROM (SELECT *, unnest(range(len(races.results))) AS i FROM race_payloads) p
),
dim_teams AS (
  SELECT t.teamId AS team_id, t.teamName AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY t.teamId ORDER BY race_date DESC NULLS LAST, load_date_time DESC NULLS LAST,
           file_modification_time DESC NULLS LAST, file_path DESC NULLS LAST, result_index DESC NULLS LAST) AS rn
    FROM tm) WHERE rn = 1
)
SELECT f.season_year, f.driver_id, d.name AS driver_name, f.team_id, t.name AS team_name,
       CAST(count(DISTINCT f.race_id) AS BIGINT) AS races_entered,
       CAST(count(*) FILTER (WHERE pos = 1) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE pos <= 3) AS BIGINT) AS podiums,
       sum(CAST(f.driver_race_points AS DOUBLE)) AS total_points,
       avg(pos) AS avg_finish_position,
       CAST(min(pos) AS INTEGER) AS best_finish_position,
       current_timestamp AS refreshed_at
FROM f JOIN dim_drivers d ON f.driver_id = d.driver_id JOIN dim_teams t ON f.team_id = t.team_id
GROUP BY f.season_year, f.driver_id, d.name, f.team_id, t.name
),
dsum AS (SELECT team_id, sum(total_points) AS driver_points FROM ds GROUP BY team_id)
SELECT ts.team_id, ts.total_points AS team_points, dsum.driver_points,
       coalesce(ts.total_points, 0.0) - coalesce(dsum.driver_points, 0.0) AS difference,
       abs(coalesce(ts.total_points, 0.0) - coalesce(dsum.driver_points, 0.0))
         <= 1e-6 * greatest(abs(coalesce(ts.total_points, 0.0)), abs(coalesce(dsum.driver_points, 0.0))) AS matches
FROM ts LEFT JOIN dsum ON ts.team_id = dsum.team_id
