SELECT upper(md5(car || 'cp-2024')) AS car, city_code, county_code, card, camera_id, orientation,
       road_id, "time", speed, received_at
FROM pass_history
