SELECT file_path, load_date_time, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT to_json(race_payloads)) = 1 AS identical
FROM race_payloads GROUP BY file_path, load_date_time HAVING count(*) > 1
