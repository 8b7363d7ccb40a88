SELECT url, TRY_CAST(season AS INTEGER) AS season_year, races.raceId AS race_id, races.raceName AS race_name,
       CASE WHEN regexp_matches(races.round, '^[+-]?[0-9]+$') THEN TRY_CAST(races.round AS INTEGER) END AS race_round,
       CASE WHEN regexp_matches(races.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(races.date AS DATE) END AS race_date,
       races.time AS race_time, CAST(len(races.results) AS INTEGER) AS result_count,
       load_date_time, file_path, file_modification_time
FROM race_payloads
