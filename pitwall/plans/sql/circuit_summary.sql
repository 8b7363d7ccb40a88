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
lines AS (
  SELECT f.file_path, f.modification_time, CAST(g.n AS INTEGER) AS line_number,
         regexp_replace(string_split(f.content, chr(10))[g.n], chr(13) || '$', '') AS line,
         regexp_replace(string_split(f.content, chr(10))[1], chr(13) || '$', '') AS header
  FROM track_type_files f, LATERAL (SELECT unnest(range(2, len(string_split(f.content, chr(10))) + 1)) AS n) g
),
rows AS (
  SELECT nullif(string_split(line, ',')[1], '') AS circuit_id, nullif(string_split(line, ',')[2], '') AS track_type,
         modification_time AS load_date_time, file_path, line_number
  FROM lines WHERE header = 'circuit_Id,track_type' AND NOT regexp_matches(line, '^\s*$')
),
latest_track AS (
  SELECT circuit_id, track_type, load_date_time, file_path FROM (
    SELECT *, row_number() OVER (PARTITION BY circuit_id ORDER BY load_date_time DESC NULLS LAST, file_path DESC NULLS LAST,
           line_number DESC NULLS LAST) AS rn FROM rows) WHERE rn = 1
),
circ AS (
SELECT p.races.circuit[1].circuitId AS circuit_id, p.races.circuit[1].circuitName AS name,
       p.races.circuit[1].city AS city, p.races.circuit[1].country AS country, p.races.circuit[1].circuitLength AS length,
       TRY_CAST(p.races.circuit[1].corners AS INTEGER) AS corners,
       TRY_CAST(p.races.circuit[1].firstParticipationYear AS INTEGER) AS first_participation_year,
       p.races.circuit[1].lapRecord AS lap_record, p.races.circuit[1].fastestLapDriverId AS fastest_lap_driver_id,
       p.races.circuit[1].fastestLapTeamId AS fastest_lap_team_id,
       TRY_CAST(p.races.circuit[1].fastestLapYear AS INTEGER) AS fastest_lap_year,
       CASE WHEN regexp_matches(p.races.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(p.races.date AS DATE) END AS race_date, p.load_date_time, p.file_path, p.file_modification_time
FROM race_payloads p
),
dim_circuits AS (
  SELECT c.circuit_id, c.name, c.city, c.country, lt.track_type, c.length, c.corners, c.first_participation_year,
         c.lap_record, c.fastest_lap_driver_id, c.fastest_lap_team_id, c.fastest_lap_year, c.race_date, c.load_date_time
  FROM (SELECT *, row_number() OVER (PARTITION BY circuit_id ORDER BY race_date DESC NULLS LAST, load_date_time DESC NULLS LAST, file_modification_time DESC NULLS LAST, file_path DESC NULLS LAST) AS rn FROM circ) c
  LEFT JOIN latest_track lt ON c.circuit_id = lt.circuit_id
  WHERE c.rn = 1
),
held AS (
  SELECT circuit_id, CAST(count(DISTINCT race_id) AS BIGINT) AS races, min(race_date) AS opened, max(race_date) AS latest
  FROM f WHERE circuit_id IS NOT NULL GROUP BY circuit_id
)
SELECT circuit_id, name AS circuit_name, city, country, track_type, races AS total_races_held, opened AS first_race_date,
       latest AS last_race_date, lap_record AS lap_record_time, fastest_lap_driver_id, now() AS refreshed_at
FROM held JOIN dim_circuits USING (circuit_id)
