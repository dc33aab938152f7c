WITH s AS (
  SELECT *, lead("time") OVER w AS next_time, lead(card) OVER w AS next_card
  FROM ({stops}) WINDOW w AS (PARTITION BY car ORDER BY "time", card)
)
SELECT DATE '1970-01-01' + CAST(floor("time" / 86400) AS INTEGER) AS day, card AS from_card, next_card AS to_card,
       count(*) AS trips, CAST(median(next_time - "time") AS DOUBLE) AS median_seconds
FROM s WHERE next_card <> card AND next_time - "time" <= 3600 GROUP BY ALL
