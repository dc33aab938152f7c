SELECT car || '_' || CAST("time" AS VARCHAR) AS id, count(*) AS passes, count(DISTINCT card) AS cards
FROM pass_history WHERE car IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT (car, city_code, county_code, card, camera_id, orientation, road_id, "time", speed)) > 1
