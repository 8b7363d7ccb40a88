SELECT 'race_payloads' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM race_payloads)) AS BIGINT) AS distinct_rows FROM race_payloads
UNION ALL
SELECT 'landing_files', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM landing_files)) FROM landing_files
UNION ALL
SELECT 'track_type_files', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM track_type_files)) FROM track_type_files
UNION ALL
SELECT 'fetch_requests', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM fetch_requests)) FROM fetch_requests
