SELECT upper(md5(car || 'cp-2024')) || '_' || CAST("time" AS VARCHAR) AS id,
       upper(md5(car || 'cp-2024')) AS car,
       camera_id, "time", speed, road_id, card, orientation, county_code, city_code, lon, lat, location, _timestamp
FROM ({search_documents})
