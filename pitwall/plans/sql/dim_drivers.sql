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
