SELECT * FROM (
  SELECT DATE '1970-01-01' + CAST(floor("time" / 86400) AS INTEGER) AS day, card, count(*) AS passes,
         max(arrival_time) AS last_write
  FROM ({decode_pass_messages}) GROUP BY ALL
) WHERE epoch_us(last_write) + 86400000000 > (SELECT epoch_us(max(arrival_time)) FROM pass_messages)
