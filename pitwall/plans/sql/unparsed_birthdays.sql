WITH t AS (
  SELECT p.races.results[i + 1].driver.driverId AS driver_id, p.races.results[i + 1].driver.birthday AS birthday_text
  FROM (SELECT *, unnest(range(len(races.results))) AS i FROM race_payloads) p
)
SELECT driver_id, birthday_text, CAST(count(*) AS BIGINT) AS occurrences
FROM t WHERE birthday_text IS NOT NULL AND coalesce(CASE WHEN regexp_matches(birthday_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(birthday_text AS DATE) END, CASE WHEN regexp_matches(birthday_text, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(birthday_text, '%d/%m/%Y') AS DATE) END) IS NULL
GROUP BY driver_id, birthday_text
