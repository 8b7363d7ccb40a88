SELECT CAST(timezone('UTC', load_date_time) AS DATE) AS load_day,
       CAST(count(DISTINCT file_path) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE api IS NULL AND "limit" IS NULL AND "offset" IS NULL AND races IS NULL
                              AND season IS NULL AND total IS NULL AND url IS NULL) AS BIGINT) AS unreadable,
       CAST(sum(coalesce(len(races.results), 0)) AS BIGINT) AS results
FROM race_payloads GROUP BY 1
