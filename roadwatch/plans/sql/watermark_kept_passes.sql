WITH s AS (
  SELECT *, CAST(floor(epoch_us(arrival_time) / 5000000) AS BIGINT) AS b FROM ({decode_pass_messages})
), pb AS (
  SELECT b, max("time") AS mt FROM s GROUP BY b
), wm AS (
  SELECT b, max(mt) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 86400 AS w FROM pb
)
SELECT s.* FROM s JOIN wm ON s.b = wm.b
WHERE wm.w IS NULL OR (floor(s."time" / 86400) + 1) * 86400 > wm.w
