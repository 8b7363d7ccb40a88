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
