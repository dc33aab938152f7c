SELECT DISTINCT DATE '1970-01-01' + CAST(floor("time" / 86400) AS INTEGER) AS day, road_id, car
FROM pass_history WHERE car IS NOT NULL
