SELECT to_timestamp((floor(epoch_us(arrival_time) / 60000000) + i) * 60) AS window_end, card, count(*) AS passes
FROM ({decode_pass_messages}) CROSS JOIN generate_series(1, 5) AS t(i)
GROUP BY ALL
