SELECT DATE '1970-01-01' + CAST(floor("time" / 86400) AS INTEGER) AS day, card, count(*) AS passes,
       count(*) FILTER (WHERE epoch_us(arrival_time) - "time" * 1000000 > 600000000) AS late_10m,
       count(*) FILTER (WHERE epoch_us(arrival_time) - "time" * 1000000 > 3600000000) AS late_1h,
       count(*) FILTER (WHERE epoch_us(arrival_time) - "time" * 1000000 > 86400000000) AS late_24h,
       max(epoch_us(arrival_time) - "time" * 1000000) / 1e6 AS max_delay
FROM ({decode_pass_messages}) GROUP BY ALL
