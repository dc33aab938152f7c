SELECT topic, kafka_partition, CAST(sum(n - 1) AS BIGINT) AS deliveries_extra, count(*) AS records_repeated,
       min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset
FROM (SELECT topic, kafka_partition, kafka_offset, count(*) AS n FROM pass_messages GROUP BY ALL)
WHERE n > 1 GROUP BY ALL
