WITH r AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, arrival_time, value
  FROM pass_messages
), p AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
                 THEN value::JSON END AS j
  FROM r
), t AS (
  SELECT *,
    json_type(j, '$.car') AS car_t, json_type(j, '$.card') AS card_t, json_type(j, '$.road_id') AS road_t,
    json_type(j, '$.time') AS time_t, json_type(j, '$.speed') AS speed_t,
    json_extract_string(j, '$.card') AS card_s, json_extract_string(j, '$.road_id') AS road_s,
    json_extract_string(j, '$.time') AS time_s, json_extract_string(j, '$.speed') AS speed_s
  FROM p
), d AS (
  SELECT topic, kafka_partition, kafka_offset, arrival_time, value, j, car_t, card_t, road_t, time_t, speed_t,
    CASE WHEN car_t = 'VARCHAR' THEN json_extract_string(j, '$.car') END AS car,
    CASE WHEN json_type(j, '$.city_code') = 'VARCHAR' THEN json_extract_string(j, '$.city_code') END AS city_code,
    CASE WHEN json_type(j, '$.county_code') = 'VARCHAR' THEN json_extract_string(j, '$.county_code') END AS county_code,
    CASE WHEN card_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(card_s AS BIGINT)
         WHEN card_t = 'VARCHAR' AND regexp_full_match(card_s, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(card_s) AS BIGINT) END AS card,
    CASE WHEN json_type(j, '$.camera_id') = 'VARCHAR' THEN json_extract_string(j, '$.camera_id') END AS camera_id,
    CASE WHEN json_type(j, '$.orientation') = 'VARCHAR' THEN json_extract_string(j, '$.orientation') END AS orientation,
    CASE WHEN road_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(road_s AS BIGINT)
         WHEN road_t = 'VARCHAR' AND regexp_full_match(road_s, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(road_s) AS BIGINT) END AS road_id,
    CASE WHEN time_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(time_s AS BIGINT)
         WHEN time_t = 'VARCHAR' AND regexp_full_match(time_s, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(time_s) AS BIGINT) END AS "time",
    CASE WHEN speed_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(speed_s AS DOUBLE)
         WHEN speed_t = 'VARCHAR' AND regexp_full_match(speed_s, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(speed_s) AS DOUBLE) END AS speed
  FROM t
)
SELECT topic, kafka_partition, kafka_offset, arrival_time, value,
       car, city_code, county_code, card, camera_id, orientation, road_id, "time", speed,
       CASE WHEN j IS NULL THEN 'malformed'
            WHEN coalesce(car_t, 'NULL') = 'NULL' OR coalesce(card_t, 'NULL') = 'NULL' OR coalesce(road_t, 'NULL') = 'NULL'
              OR coalesce(time_t, 'NULL') = 'NULL' OR coalesce(speed_t, 'NULL') = 'NULL' THEN 'missing_field'
            WHEN car IS NULL OR card IS NULL OR road_id IS NULL OR "time" IS NULL OR speed IS NULL THEN 'bad_type'
       END AS reason
FROM d
