"""Questions in SQL over the stored datasets, each known by its own name."""

DRIVERS_BY_TRACK_TYPE = r"""
WITH placed AS (
  SELECT *, CASE WHEN driver_race_final_position RLIKE '^[+-]?[0-9]+\\z'
                 THEN try_cast(driver_race_final_position AS int) END AS place
  FROM fact_race_results
),
tracks AS (
  SELECT circuit_id, nullif(lower(regexp_replace(track_type, '^\\s+|\\s+$', '')), '') AS track_type
  FROM dim_circuits
)
SELECT p.driver_id, t.track_type, any_value(d.name) AS driver_name,
       count(p.race_id) AS races_entered,
       count_if(p.place = 1) AS wins,
       count_if(p.place <= 3) AS podiums,
       sum(CAST(p.driver_race_points AS double)) AS total_points,
       avg(p.place) AS avg_finish_position
FROM placed p
JOIN dim_drivers d ON d.driver_id = p.driver_id
LEFT JOIN tracks t ON t.circuit_id = p.circuit_id
GROUP BY p.driver_id, t.track_type
"""
