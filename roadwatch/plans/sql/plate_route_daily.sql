SELECT DATE '1970-01-01' + CAST(floor("time" / 86400) AS INTEGER) AS day, car,
       list(card ORDER BY "time", card) AS cards, list("time" ORDER BY "time", card) AS times
FROM ({stops}) GROUP BY ALL
