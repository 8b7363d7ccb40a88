WITH t AS (
  SELECT p.races.results[i + 1].driver.birthday AS birthday_text FROM (SELECT *, unnest(range(len(races.results))) AS i FROM race_payloads) p
)
SELECT birthday_text, coalesce(CASE WHEN regexp_matches(birthday_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(birthday_text AS DATE) END, CASE WHEN regexp_matches(birthday_text, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(birthday_text, '%d/%m/%Y') AS DATE) END) AS birthday,
       CASE WHEN regexp_matches(birthday_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(birthday_text AS DATE) IS NOT NULL THEN 'iso'
            WHEN regexp_matches(birthday_text, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AND try_strptime(birthday_text, '%d/%m/%Y') IS NOT NULL THEN 'day_first' END AS fmt,
       CAST(count(*) AS BIGINT) AS occurrences
FROM t WHERE birthday_text IS NOT NULL GROUP BY birthday_text
