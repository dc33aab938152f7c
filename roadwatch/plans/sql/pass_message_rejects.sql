SELECT topic, kafka_partition, kafka_offset, arrival_time, value, reason
FROM ({classified_messages}) WHERE reason IS NOT NULL
