WITH s AS (
  SELECT *, lag("time") OVER w AS before FROM ({stops}) WINDOW w AS (PARTITION BY car ORDER BY "time", card)
), j AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR "time" - before > 3600)
    OVER (PARTITION BY car ORDER BY "time", card ROWS UNBOUNDED PRECEDING) AS journey
  FROM s
), ends AS (
  SELECT car, min("time") AS began, arg_min(card, ("time", card)) AS from_card, arg_max(card, ("time", card)) AS to_card
  FROM j GROUP BY car, journey HAVING count(*) > 1
)
SELECT DATE '1970-01-01' + CAST(floor(began / 86400) AS INTEGER) AS day, from_card, to_card,
       count(*) AS journeys, count(DISTINCT car) AS vehicles
FROM ends GROUP BY ALL
