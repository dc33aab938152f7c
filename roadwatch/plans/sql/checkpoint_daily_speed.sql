SELECT DATE '1970-01-01' + CAST(floor("time" / 86400) AS INTEGER) AS day, card,
       sum(speed) / count(*) AS avg_speed, count(*) AS passes
FROM pass_history WHERE speed IS NOT NULL GROUP BY ALL
