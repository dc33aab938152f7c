SELECT 'road_day_flow|' || strftime(day, '%Y-%m-%d') || '|' || CAST(road_id AS VARCHAR) AS count_key,
       'road_day_cars|' || strftime(day, '%Y-%m-%d') || '|' || CAST(road_id AS VARCHAR) AS set_key,
       CAST(vehicles AS VARCHAR) AS vehicles, cars, CAST(86400 AS BIGINT) AS ttl_seconds
FROM ({road_vehicle_roster})
