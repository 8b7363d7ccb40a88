WITH parts AS (
  SELECT *, regexp_extract(file_path, '([^/]*)$', 1) AS name, '^([^_/]+)_([^_/]+)_([0-9]+)\.json$' AS form FROM race_payloads
),
named AS (
  SELECT *, CASE WHEN regexp_matches(name, form) THEN regexp_extract(name, form, 1) END AS path_season,
         CASE WHEN regexp_matches(name, form) THEN regexp_extract(name, form, 2) END AS path_round
  FROM parts
)
SELECT file_path, load_date_time, path_season, path_round,
       'https://racing-feed.example.test/api/' || path_season || '/' || path_round || '/race' AS path_source_url,
       CASE WHEN path_season IS NOT NULL THEN bool_or(path_season IS DISTINCT FROM season_requested
                                                      OR path_round IS DISTINCT FROM round_requested) END AS mismatch
FROM named
GROUP BY file_path, load_date_time, path_season, path_round
