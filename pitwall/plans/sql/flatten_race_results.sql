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
)
SELECT * FROM r
