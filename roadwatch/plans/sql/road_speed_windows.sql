SELECT to_timestamp((floor("time" / 10) + i) * 10) AS window_end, road_id,
       sum(speed) / count(*) AS avg_speed, count(*) AS passes
FROM pass_history CROSS JOIN generate_series(1, 60) AS t(i)
WHERE speed IS NOT NULL
GROUP BY ALL
