WITH lines AS ({checkpoint_lines}),
valid AS (SELECT * FROM lines WHERE card IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL),
d AS ({decode_pass_messages}),
located_at AS (
  SELECT d.topic, d.kafka_partition, d.kafka_offset, v.lon, v.lat,
         row_number() OVER (PARTITION BY d.topic, d.kafka_partition, d.kafka_offset
                            ORDER BY v.load_id DESC, v.line_no DESC) AS rn
  FROM d JOIN valid v ON v.card = d.card AND v.loaded_at <= d.arrival_time
), c AS (
  SELECT d.car || '_' || CAST(d."time" AS VARCHAR) AS id, d.*, a.lon, a.lat
  FROM d LEFT JOIN (SELECT * FROM located_at WHERE rn = 1) a
    ON a.topic = d.topic AND a.kafka_partition = d.kafka_partition AND a.kafka_offset = d.kafka_offset
), p AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY
      arrival_time DESC, card DESC NULLS LAST, camera_id DESC NULLS LAST, speed DESC NULLS LAST, car DESC NULLS LAST,
      "time" DESC NULLS LAST, road_id DESC NULLS LAST, orientation DESC NULLS LAST,
      county_code DESC NULLS LAST, city_code DESC NULLS LAST, lon DESC NULLS LAST, lat DESC NULLS LAST) AS rn
  FROM c
)
SELECT id, car, camera_id, "time", speed, road_id, card, orientation, county_code, city_code, lon, lat,
       CASE WHEN lon IS NULL OR lat IS NULL THEN NULL ELSE [lon, lat] END AS location,
       "time" * 1000 AS _timestamp
FROM p WHERE rn = 1
