WITH loads AS (
  SELECT TRY_CAST(season AS INTEGER) AS season_year, races.raceId AS race_id, load_date_time, file_modification_time, file_path,
         unnest(range(len(races.results))) AS place, unnest(races.results) AS r
  FROM race_payloads
),
fact AS (
  SELECT season_year, race_id, r.driver.driverId AS driver_id, r.team.teamId AS team_id, coalesce(r.points, 0) AS points,
         CASE WHEN regexp_matches(r.position, '^[+-]?[0-9]+$') THEN TRY_CAST(r.position AS HUGEINT) END AS finish,
         CASE WHEN regexp_matches(r.grid, '^[+-]?[0-9]+$') THEN TRY_CAST(r.grid AS HUGEINT) END AS grid
  FROM loads
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY load_date_time DESC NULLS LAST,
          file_modification_time DESC NULLS LAST, file_path DESC NULLS LAST, place DESC) = 1
)
SELECT season_year, team_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races_together,
       count(*) FILTER (WHERE a.finish < b.finish) AS a_ahead, count(*) FILTER (WHERE b.finish < a.finish) AS b_ahead,
       count(*) FILTER (WHERE a.grid < b.grid) AS a_started_ahead, count(*) FILTER (WHERE b.grid < a.grid) AS b_started_ahead,
       sum(CAST(CAST(a.points AS FLOAT) AS DOUBLE)) AS a_points, sum(CAST(CAST(b.points AS FLOAT) AS DOUBLE)) AS b_points
FROM fact a JOIN fact b USING (season_year, race_id, team_id)
WHERE a.driver_id < b.driver_id
GROUP BY season_year, team_id, a.driver_id, b.driver_id
