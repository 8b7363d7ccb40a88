WITH lines AS (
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
dd AS (
WITH d AS (
SELECT p.races.results[i + 1].driver.driverId AS driver_id, p.races.results[i + 1].driver.name AS name,
       p.races.results[i + 1].driver.surname AS surname, p.races.results[i + 1].driver.shortName AS shortname,
       p.races.results[i + 1].driver.nationality AS nationality,
       coalesce(CASE WHEN regexp_matches(p.races.results[i + 1].driver.birthday, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(p.races.results[i + 1].driver.birthday AS DATE) END, CASE WHEN regexp_matches(p.races.results[i + 1].driver.birthday, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(p.races.results[i + 1].driver.birthday, '%d/%m/%Y') AS DATE) END) AS birthday,
       TRY_CAST(p.races.results[i + 1].driver.number AS INTEGER) AS number,
       CASE WHEN regexp_matches(p.races.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(p.races.date AS DATE) END AS race_date, CAST(i AS INTEGER) AS result_index, p.load_date_time, p.file_path, p.file_modification_time
FROM (SELECT *, unnest(range(len(races.results))) AS i FROM race_payloads) p
)
SELECT driver_id, name, surname, shortname, nationality, birthday, number, race_date, load_date_time FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY race_date DESC NULLS LAST, load_date_time DESC NULLS LAST, file_modification_time DESC NULLS LAST, file_path DESC NULLS LAST, result_index DESC NULLS LAST) AS rn FROM d
) WHERE rn = 1
),
dt AS (
WITH t AS (
SELECT p.races.results[i + 1].team.teamId AS team_id, p.races.results[i + 1].team.teamName AS name,
       p.races.results[i + 1].team.nationality AS nationality,
       TRY_CAST(p.races.results[i + 1].team.firstAppareance AS INTEGER) AS first_appearance,
       TRY_CAST(p.races.results[i + 1].team.constructorsChampionships AS INTEGER) AS constructors_championships,
       TRY_CAST(p.races.results[i + 1].team.driversChampionships AS INTEGER) AS drivers_championships,
       CASE WHEN regexp_matches(p.races.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(p.races.date AS DATE) END AS race_date, CAST(i AS INTEGER) AS result_index, p.load_date_time, p.file_path, p.file_modification_time
FROM (SELECT *, unnest(range(len(races.results))) AS i FROM race_payloads) p
)
SELECT team_id, name, nationality, first_appearance, constructors_championships, drivers_championships, race_date,
       load_date_time FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY race_date DESC NULLS LAST, load_date_time DESC NULLS LAST, file_modification_time DESC NULLS LAST, file_path DESC NULLS LAST, result_index DESC NULLS LAST) AS rn FROM t
) WHERE rn = 1
)
SELECT c.circuit_id, c.lap_record, c.fastest_lap_year, c.fastest_lap_driver_id, d.name AS driver_name,
       d.surname AS driver_surname, c.fastest_lap_team_id, t.name AS team_name
FROM dim_circuits c
LEFT JOIN dd d ON c.fastest_lap_driver_id = d.driver_id
LEFT JOIN dt t ON c.fastest_lap_team_id = t.team_id
WHERE c.circuit_id IS NOT NULL
