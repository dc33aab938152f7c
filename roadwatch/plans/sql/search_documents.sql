WITH c AS (
  SELECT car || '_' || CAST("time" AS VARCHAR) AS id, * FROM ({located_passes}) WHERE car IS NOT NULL
), p AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY
      card DESC NULLS LAST, camera_id DESC NULLS LAST, speed DESC NULLS LAST, car DESC NULLS LAST,
      "time" DESC NULLS LAST, road_id DESC NULLS LAST, orientation DESC NULLS LAST,
      county_code DESC NULLS LAST, city_code DESC NULLS LAST, lon DESC NULLS LAST, lat DESC NULLS LAST) AS rn
  FROM c
)
SELECT id, car, camera_id, "time", speed, road_id, card, orientation, county_code, city_code, lon, lat,
       CASE WHEN lon IS NULL OR lat IS NULL THEN NULL ELSE [lon, lat] END AS location,
       "time" * 1000 AS _timestamp
FROM p WHERE rn = 1
