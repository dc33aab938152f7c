SELECT to_timestamp((floor("time" / 60) + i) * 60) AS window_end, card, count(*) AS passes
FROM pass_history CROSS JOIN generate_series(1, 5) AS t(i)
GROUP BY ALL
