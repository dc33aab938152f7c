"""Data-quality reports: unknown checkpoints, lateness, redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.temporal import event_day


def unknown_checkpoint_passes(passes: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per checkpoint without a location: passes, first and last time.

    Passes are first reduced to one row per checkpoint (partial aggregate),
    then anti-joined with the dimension, so the join sees checkpoint-sized
    inputs only.
    """
    per_card = passes.groupBy("card").agg(
        F.count(F.lit(1)).alias("passes"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    known = dimension.select("card")
    return per_card.join(known, "card", "left_anti")


def late_arrival_profile(decoded: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per checkpoint and event day: passes and how many arrived late.

    ``delay`` is arrival minus event time in fractional seconds; late counts
    are for delays above 10 minutes, 1 hour and 24 hours.
    """
    micros = F.unix_micros("arrival_time") - F.col("time") * 1_000_000
    delay = micros / 1_000_000
    return decoded.groupBy(event_day("time", tz).alias("day"), "card").agg(
        F.count(F.lit(1)).alias("passes"),
        F.count(F.when(delay > 600, 1)).alias("late_10m"),
        F.count(F.when(delay > 3600, 1)).alias("late_1h"),
        F.count(F.when(delay > 86400, 1)).alias("late_24h"),
        (F.max(micros) / 1_000_000).alias("max_delay"),
    )


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Per topic partition with redeliveries: extra deliveries and the
    repeated offset range."""
    per_record = messages.groupBy("topic", "kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("n")
    )
    repeated = per_record.where(F.col("n") > 1)
    return repeated.groupBy("topic", "kafka_partition").agg(
        F.sum(F.col("n") - 1).cast("long").alias("deliveries_extra"),
        F.count(F.lit(1)).alias("records_repeated"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )
