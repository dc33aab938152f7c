SELECT DATE '1970-01-01' + CAST(floor("time" / 86400) AS INTEGER) AS day, road_id, count(DISTINCT car) AS vehicles
FROM pass_history GROUP BY ALL
