WITH f AS (
  SELECT DATE '1970-01-01' + CAST(floor("time" / 86400) AS INTEGER) AS day, card, count(*) AS passes
  FROM pass_history GROUP BY ALL
), r AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY passes DESC, card ASC) AS INTEGER) AS rank, card, passes
  FROM f
)
SELECT day, rank, card, passes FROM r WHERE rank <= 10
