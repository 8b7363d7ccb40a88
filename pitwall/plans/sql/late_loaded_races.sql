WITH d AS (
  SELECT file_path, load_date_time, races.raceId AS race_id,
         CASE WHEN regexp_matches(races.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(races.date AS DATE) END AS race_date
  FROM race_payloads
),
v AS (SELECT * FROM d WHERE race_date IS NOT NULL),
one AS (SELECT DISTINCT ON (file_path, load_date_time) * FROM v)
SELECT o.file_path, o.load_date_time, o.race_id, o.race_date,
       (SELECT max(race_date) FROM v WHERE v.load_date_time < o.load_date_time) AS newest_prior_race_date
FROM one o
WHERE o.race_date < (SELECT max(race_date) FROM v WHERE v.load_date_time < o.load_date_time)
