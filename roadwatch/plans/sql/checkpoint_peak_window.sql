WITH f AS (
  SELECT CAST((floor("time" / 60) + i) * 60 AS BIGINT) AS end_s, card, count(*) AS passes
  FROM pass_history CROSS JOIN generate_series(1, 5) AS t(i)
  GROUP BY ALL
), d AS (
  SELECT *, DATE '1970-01-01' + CAST(floor((end_s - 1) / 86400) AS INTEGER) AS day FROM f
), m AS (
  SELECT day, card, max(passes) AS peak_passes, count(*) FILTER (WHERE passes > 0) AS windows FROM d GROUP BY ALL
)
SELECT m.day, m.card, to_timestamp(min(d.end_s)) AS peak_end, m.peak_passes, m.windows
FROM m JOIN d ON d.day = m.day AND d.card = m.card AND d.passes = m.peak_passes
GROUP BY m.day, m.card, m.peak_passes, m.windows
