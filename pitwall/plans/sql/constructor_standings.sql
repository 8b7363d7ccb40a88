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
),
s AS (
  SELECT f.season_year, f.team_id, t.name AS team_name,
         sum(coalesce(CAST(f.driver_race_points AS DOUBLE), 0.0)) AS total_points,
         CAST(count(*) FILTER (WHERE pos = 1) AS BIGINT) AS wins
  FROM f JOIN dim_teams t ON f.team_id = t.team_id
  WHERE f.season_year IS NOT NULL AND f.team_id IS NOT NULL
  GROUP BY f.season_year, f.team_id, t.name
)
SELECT season_year, team_id, team_name, total_points, wins,
       CAST(rank() OVER (PARTITION BY season_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS standing
FROM s
