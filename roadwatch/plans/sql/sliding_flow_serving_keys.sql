SELECT 'card_window_flow|' || strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d:%H:%M') || '|' || CAST(card AS VARCHAR) AS key,
       CAST(passes AS VARCHAR) AS value
FROM (
  SELECT CAST((floor("time" / 60) + i) * 60 AS BIGINT) AS end_s, card, count(*) AS passes
  FROM pass_history CROSS JOIN generate_series(1, 5) AS t(i)
  GROUP BY ALL
)
