WITH seen AS (
  SELECT season, CAST(races.round AS BIGINT) AS round, max(coalesce(len(races.results), 0)) > 0 AS loaded
  FROM race_payloads
  WHERE season BETWEEN -2147483648 AND 2147483647 AND regexp_matches(races.round, '^[+]?[0-9]+$')
    AND TRY_CAST(races.round AS INTEGER) >= 1
  GROUP BY ALL
),
-- Every known round by itself; missing neighbours have the same distance to their row number.
known AS (SELECT season, unnest(range(1, max(round) + 1)) AS round FROM seen GROUP BY season),
missing AS (
  SELECT season, round, round - row_number() OVER (PARTITION BY season ORDER BY round) AS island
  FROM known ANTI JOIN (FROM seen WHERE loaded) USING (season, round)
)
SELECT CAST(season AS INTEGER) AS season_year, CAST(min(round) AS INTEGER) AS first_round,
       CAST(max(round) AS INTEGER) AS last_round, count(*) AS missing_rounds
FROM missing GROUP BY season, island
