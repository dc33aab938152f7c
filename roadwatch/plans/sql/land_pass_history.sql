SELECT car, city_code, county_code, card, camera_id, orientation, road_id, "time", speed, arrival_time AS received_at
FROM ({decode_pass_messages})
