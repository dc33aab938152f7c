SELECT to_timestamp((floor(epoch_us(arrival_time) / 10000000) + i) * 10) AS window_end, road_id,
       sum(speed) / count(*) AS avg_speed, count(*) AS passes
FROM ({decode_pass_messages}) CROSS JOIN generate_series(1, 60) AS t(i)
GROUP BY ALL
