WITH s AS ({stops}),
met AS (
  SELECT DISTINCT w.car, o.car AS companion, w.card, w."time"
  FROM (SELECT * FROM s WHERE car IN ({watchlist_snapshot})) w
  JOIN s o ON o.card = w.card AND o.car <> w.car AND o."time" BETWEEN w."time" - 60 AND w."time" + 60
)
SELECT car, companion, count(DISTINCT card) AS checkpoints, count(*) AS meetings,
       min("time") AS first_time, max("time") AS last_time
FROM met GROUP BY car, companion HAVING count(DISTINCT card) >= 2
