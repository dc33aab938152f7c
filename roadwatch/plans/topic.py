"""Batch jobs over the raw pass topic (``pass_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.temporal import event_day
from roadwatch.operators import quality, serving
from roadwatch.sources import messages, tables


def _topic(spark, tables_dir) -> DataFrame:
    return tables.pass_messages(spark, tables_dir)


def decoded_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_pass_messages(_topic(spark, tables_dir))


def decode_pass_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed passes, one row per distinct valid record."""
    return decoded_passes(spark, tables_dir)


def pass_message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that do not decode into a valid pass, with a reason."""
    return messages.pass_message_rejects(_topic(spark, tables_dir))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records delivered more than once."""
    return quality.redelivered_messages(_topic(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per checkpoint and day: how late passes reached the topic."""
    return quality.late_arrival_profile(decoded_passes(spark, tables_dir))


def live_daily_flow_keys(spark: SparkSession, tables_dir: str, ttl: int = serving.DAY_TTL_SECONDS) -> DataFrame:
    """Daily checkpoint totals still live under expiry at the latest arrival.

    A key is written whenever one of its passes arrives; it stays live for
    ``ttl`` seconds after its last write.  The instant asked about is the
    latest arrival on the topic, taken as a scalar subquery.
    """
    decoded = decoded_passes(spark, tables_dir)
    totals = decoded.groupBy(event_day("time").alias("day"), "card").agg(
        F.count(F.lit(1)).alias("passes"), F.max("arrival_time").alias("last_write")
    )
    as_of = _topic(spark, tables_dir).select(F.max("arrival_time")).scalar()
    return serving.live_keys(totals, as_of, ttl)
