SELECT p.races.circuit[1].circuitId AS circuit_id, p.races.circuit[1].circuitName AS name,
       p.races.circuit[1].city AS city, p.races.circuit[1].country AS country, p.races.circuit[1].circuitLength AS length,
       TRY_CAST(p.races.circuit[1].corners AS INTEGER) AS corners,
       TRY_CAST(p.races.circuit[1].firstParticipationYear AS INTEGER) AS first_participation_year,
       p.races.circuit[1].lapRecord AS lap_record, p.races.circuit[1].fastestLapDriverId AS fastest_lap_driver_id,
       p.races.circuit[1].fastestLapTeamId AS fastest_lap_team_id,
       TRY_CAST(p.races.circuit[1].fastestLapYear AS INTEGER) AS fastest_lap_year,
       CASE WHEN regexp_matches(p.races.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(p.races.date AS DATE) END AS race_date, p.load_date_time, p.file_path, p.file_modification_time
FROM race_payloads p
