WITH res AS (
  SELECT file_path, load_date_time, CAST(i AS INTEGER) AS result_index, races.results[i + 1] AS e
  FROM (SELECT *, unnest(range(len(races.results))) AS i FROM race_payloads)
),
bad AS (
  SELECT file_path, load_date_time, CAST(NULL AS INTEGER) AS result_index, 'round' AS field, races.round AS value
  FROM race_payloads
  WHERE races.round IS NOT NULL
    AND NOT (regexp_matches(races.round, '^[+-]?[0-9]+$') AND TRY_CAST(races.round AS INTEGER) IS NOT NULL)
  UNION ALL
  SELECT file_path, load_date_time, NULL, 'date', races.date FROM race_payloads
  WHERE races.date IS NOT NULL
    AND NOT coalesce(regexp_matches(races.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(races.date AS DATE) IS NOT NULL, false)
  UNION ALL
  SELECT file_path, load_date_time, NULL, 'season', CAST(season AS VARCHAR) FROM race_payloads
  WHERE season NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL
  SELECT file_path, load_date_time, NULL, 'corners', CAST(races.circuit[1].corners AS VARCHAR) FROM race_payloads
  WHERE races.circuit[1].corners NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL
  SELECT file_path, load_date_time, NULL, 'firstParticipationYear', CAST(races.circuit[1].firstParticipationYear AS VARCHAR) FROM race_payloads
  WHERE races.circuit[1].firstParticipationYear NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL
  SELECT file_path, load_date_time, NULL, 'fastestLapYear', CAST(races.circuit[1].fastestLapYear AS VARCHAR) FROM race_payloads
  WHERE races.circuit[1].fastestLapYear NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL
  SELECT file_path, load_date_time, result_index, 'position', e.position FROM res
  WHERE e.position IS NOT NULL AND NOT regexp_matches(e.position, '^[+-]?[0-9]+$')
  UNION ALL
  SELECT file_path, load_date_time, result_index, 'number', CAST(e.driver.number AS VARCHAR) FROM res
  WHERE e.driver.number NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL
  SELECT file_path, load_date_time, result_index, 'constructorsChampionships', CAST(e.team.constructorsChampionships AS VARCHAR)
  FROM res WHERE e.team.constructorsChampionships NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL
  SELECT file_path, load_date_time, result_index, 'driversChampionships', CAST(e.team.driversChampionships AS VARCHAR)
  FROM res WHERE e.team.driversChampionships NOT BETWEEN -2147483648 AND 2147483647
  UNION ALL
  SELECT file_path, load_date_time, result_index, 'firstAppareance', CAST(e.team.firstAppareance AS VARCHAR)
  FROM res WHERE e.team.firstAppareance NOT BETWEEN -2147483648 AND 2147483647
)
SELECT file_path, load_date_time, result_index, field, value, CAST(count(*) AS BIGINT) AS occurrences
FROM bad GROUP BY file_path, load_date_time, result_index, field, value
