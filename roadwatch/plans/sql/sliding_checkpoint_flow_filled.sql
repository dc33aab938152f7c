WITH f AS (
  SELECT CAST((floor("time" / 60) + i) * 60 AS BIGINT) AS end_s, card, count(*) AS passes
  FROM pass_history CROSS JOIN generate_series(1, 5) AS t(i)
  GROUP BY ALL
), firsts AS (
  SELECT card, min(end_s) AS first_end FROM f GROUP BY card
), grid AS (
  SELECT card, unnest(generate_series(first_end, (SELECT max(end_s) FROM f), 60)) AS end_s FROM firsts
)
SELECT to_timestamp(g.end_s) AS window_end, g.card, coalesce(f.passes, 0) AS passes
FROM grid g LEFT JOIN f ON f.end_s = g.end_s AND f.card = g.card
