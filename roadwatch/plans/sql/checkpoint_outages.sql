WITH p AS (
  SELECT card, "time" AS last_time, lead("time") OVER (PARTITION BY card ORDER BY "time") AS next_time
  FROM (SELECT DISTINCT card, "time" FROM pass_history)
), s AS (
  SELECT *, coalesce(next_time, (SELECT max("time") FROM pass_history)) - last_time AS silent_seconds FROM p
)
SELECT * FROM s WHERE silent_seconds > 21600
