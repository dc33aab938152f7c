WITH slow AS (
  SELECT road_id, epoch(window_end) AS e, avg_speed,
         epoch(window_end) - 10 * row_number() OVER (PARTITION BY road_id ORDER BY window_end) AS run
  FROM ({road_speed_windows}) WHERE round(avg_speed, 6) < 30
)
SELECT road_id, to_timestamp(min(e)) AS started_at, to_timestamp(max(e)) AS ended_at, min(avg_speed) AS lowest_speed
FROM slow GROUP BY road_id, run
