SELECT 'race_results_unnested' AS table_name, CAST(coalesce(sum(len(races.results)), 0) AS BIGINT) AS rows FROM race_payloads
UNION ALL
SELECT 'race_drivers', CAST(coalesce(sum(len(races.results)), 0) AS BIGINT) FROM race_payloads
UNION ALL
SELECT 'race_teams', CAST(coalesce(sum(len(races.results)), 0) AS BIGINT) FROM race_payloads
UNION ALL
SELECT 'race_circuits', CAST(count(*) AS BIGINT) FROM race_payloads
