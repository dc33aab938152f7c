"""Streaming sources for the pass topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.temporal import day_index
from roadwatch.schema import MESSAGE_KEY, MESSAGE_SCHEMA
from roadwatch.sources.messages import classify_messages


def topic_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records landed as Parquet files (a folder or a glob), read as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                       starting_offsets: str = "earliest", **options) -> DataFrame:
    """The topic read with Spark's Kafka source, in the landed record layout.

    Needs the spark-sql-kafka package on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("value"),
    )


def distinct_records(raw: DataFrame) -> DataFrame:
    """Classified records with redelivered copies removed.

    A record is new until its topic, partition and offset have been seen,
    however late it comes, so the keys of all records stay in the streaming
    state (in RocksDB, on disk).  Decoding runs first, and ``value`` is kept
    only for rejects, so the shuffle carries narrow rows.
    """
    classified = classify_messages(raw)
    slim = classified.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    return slim.dropDuplicates(MESSAGE_KEY)


def records_and_first_visits(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """``distinct_records`` with ``new_visit`` false, and a second row with it true
    for the first record of each plate on a road and day.

    Both are told by one state: its keys are records' places in the topic and,
    beside them, plates with their road and day.
    """
    classified = classify_messages(raw)
    slim = classified.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))

    def row(visit: bool, name: str, number: str, other) -> Column:
        return F.struct(F.lit(visit).alias("new_visit"), F.col(name).alias("_name"),
                        F.col(number).cast("long").alias("_number"), other.cast("long").alias("_other"))

    record = row(False, "topic", "kafka_partition", F.col("kafka_offset"))
    visit = row(True, "car", "road_id", day_index("time", tz))
    both = F.when(F.col("reason").isNull(), F.array(record, visit)).otherwise(F.array(record))
    keys = ["new_visit", "_name", "_number", "_other"]
    return slim.select("*", F.inline(both)).dropDuplicates(keys).drop(*keys[1:])
