WITH one AS (SELECT DISTINCT ON (file_path, load_date_time) * FROM race_payloads),
c AS (
  SELECT file_path, load_date_time,
    CASE WHEN api IS NULL AND "limit" IS NULL AND "offset" IS NULL AND races IS NULL AND season IS NULL
              AND total IS NULL AND url IS NULL THEN 'unreadable'
         WHEN races IS NULL THEN 'no_race'
         WHEN races.raceId IS NULL OR races.raceId = '' THEN 'no_race_id'
         WHEN NOT coalesce(regexp_matches(races.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(races.date AS DATE) IS NOT NULL, false) THEN 'bad_date'
         WHEN races.circuit IS NULL OR len(races.circuit) = 0 THEN 'no_circuit'
         WHEN races.results IS NULL OR len(races.results) = 0 THEN 'no_results' END AS reason
  FROM one
)
SELECT file_path, load_date_time, reason IS NOT NULL AS quarantined, reason FROM c
