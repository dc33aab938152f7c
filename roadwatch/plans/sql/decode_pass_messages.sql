SELECT topic, kafka_partition, kafka_offset, arrival_time,
       car, city_code, county_code, card, camera_id, orientation, road_id, "time", speed
FROM ({classified_messages}) WHERE reason IS NULL
