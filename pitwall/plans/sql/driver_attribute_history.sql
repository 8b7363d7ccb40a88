WITH d AS (
  SELECT p.races.results[i + 1].driver.driverId AS driver_id, p.races.results[i + 1].driver.name AS name,
         p.races.results[i + 1].driver.surname AS surname, p.races.results[i + 1].driver.shortName AS shortname,
         p.races.results[i + 1].driver.nationality AS nationality,
         coalesce(CASE WHEN regexp_matches(p.races.results[i + 1].driver.birthday, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(p.races.results[i + 1].driver.birthday AS DATE) END,
                  CASE WHEN regexp_matches(p.races.results[i + 1].driver.birthday, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(p.races.results[i + 1].driver.birthday, '%d/%m/%Y') AS DATE) END) AS birthday,
         TRY_CAST(p.races.results[i + 1].driver.number AS INTEGER) AS number,
         CASE WHEN regexp_matches(p.races.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(p.races.date AS DATE) END AS race_date,
         i AS result_index, p.load_date_time, p.file_path, p.file_modification_time
  FROM (SELECT *, unnest(range(len(races.results))) AS i FROM race_payloads) p
),
m AS (
  SELECT *, lag(struct_pack(name, surname, shortname, nationality, birthday, number)) OVER w AS prev,
         struct_pack(name, surname, shortname, nationality, birthday, number) AS a
  FROM d WHERE driver_id IS NOT NULL AND race_date IS NOT NULL
  WINDOW w AS (PARTITION BY driver_id ORDER BY race_date, load_date_time, file_modification_time, file_path, result_index)
),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev IS DISTINCT FROM a THEN 1 ELSE 0 END) OVER (
           PARTITION BY driver_id ORDER BY race_date, load_date_time, file_modification_time, file_path, result_index
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version,
         CASE WHEN prev IS NULL OR prev IS DISTINCT FROM a THEN 1 ELSE 0 END AS starts
  FROM m
),
v AS (SELECT driver_id, CAST(version AS INTEGER) AS version, race_date AS valid_from, name, surname, shortname, nationality, birthday, number FROM s WHERE starts = 1)
SELECT driver_id, version, valid_from, lead(valid_from) OVER (PARTITION BY driver_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY driver_id ORDER BY version) IS NULL AS is_current,
       name, surname, shortname, nationality, birthday, number
FROM v
