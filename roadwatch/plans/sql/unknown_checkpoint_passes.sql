SELECT card, count(*) AS passes, min("time") AS first_time, max("time") AS last_time
FROM pass_history WHERE card NOT IN (SELECT card FROM ({checkpoint_dimension})) GROUP BY card
