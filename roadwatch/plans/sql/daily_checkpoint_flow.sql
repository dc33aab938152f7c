SELECT DATE '1970-01-01' + CAST(floor("time" / 86400) AS INTEGER) AS day, card, count(*) AS passes
FROM pass_history GROUP BY ALL
