WITH located AS (SELECT s.*, c.lon, c.lat FROM ({stops}) s JOIN ({checkpoint_dimension}) c USING (card)),
pairs AS (
  SELECT *, lag("time") OVER w AS prev_time, lag(card) OVER w AS prev_card, lag(lon) OVER w AS lon0, lag(lat) OVER w AS lat0
  FROM located WINDOW w AS (PARTITION BY car ORDER BY "time", card)
), far AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1, power(sin(radians(lat - lat0) / 2), 2)
              + cos(radians(lat)) * cos(radians(lat0)) * power(sin(radians(lon - lon0) / 2), 2)))) AS distance_km
  FROM pairs WHERE prev_time IS NOT NULL
)
SELECT car, "time", card, prev_time, prev_card, distance_km FROM far
WHERE distance_km > 200 * ("time" - prev_time) / 3600.0
