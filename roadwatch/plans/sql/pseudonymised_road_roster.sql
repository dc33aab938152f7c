SELECT DATE '1970-01-01' + CAST(floor("time" / 86400) AS INTEGER) AS day, road_id,
       list_sort(list(DISTINCT upper(md5(car || 'cp-2024')))) AS car_hashes, count(DISTINCT car) AS vehicles
FROM pass_history WHERE car IS NOT NULL GROUP BY ALL
