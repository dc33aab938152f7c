SELECT 'card_day_flow|' || strftime(day, '%Y-%m-%d') || ':' || CAST(card AS VARCHAR) AS key,
       CAST(passes AS VARCHAR) AS value, CAST(86400 AS BIGINT) AS ttl_seconds
FROM ({daily_checkpoint_flow})
