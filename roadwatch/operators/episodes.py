"""Stretches of time in which a road was slow or a checkpoint silent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from roadwatch.functions.temporal import SECONDS_PER_DAY


def slow_episodes(speed: DataFrame, threshold: float = 30.0, slide: int = 10, block_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Longest runs of windows ``slide`` seconds apart whose mean speed is below ``threshold``.

    ``speed`` has ``window_end, road_id, avg_speed``; means are compared at six
    decimals.  Runs are first found within blocks of time, so that a road's
    windows are spread over tasks; runs that meet at a block's edge are then joined.
    """
    end = F.unix_seconds("window_end")
    slow = speed.where(F.round("avg_speed", 6) < threshold).select(
        "road_id", end.alias("end"), F.floor(end / block_seconds).alias("_block"), "avg_speed")
    within = Window.partitionBy("road_id", "_block").orderBy("end")
    # Windows that follow each other keep the same difference to their number.
    run = F.col("end") - slide * F.row_number().over(within)
    parts = slow.withColumn("_run", run).groupBy("road_id", "_block", "_run").agg(
        F.min("end").alias("start"), F.max("end").alias("end"), F.min("avg_speed").alias("lowest"))
    by_road = Window.partitionBy("road_id").orderBy("start")
    apart = F.coalesce(F.col("start") != F.lag("end").over(by_road) + slide, F.lit(True))
    joined = parts.withColumn("_apart", apart.cast("int")).withColumn("_episode", F.sum("_apart").over(by_road))
    return joined.groupBy("road_id", "_episode").agg(
        F.timestamp_seconds(F.min("start")).alias("started_at"), F.timestamp_seconds(F.max("end")).alias("ended_at"),
        F.min("lowest").alias("lowest_speed")).drop("_episode")


def silences(passes: DataFrame, min_silence: int = 21600) -> DataFrame:
    """Periods of more than ``min_silence`` seconds in which a checkpoint saw no vehicle.

    A silence is longer than a block of ``min_silence`` seconds, so it always
    begins with the last pass of one block and ends with the first of a later
    one.  Passes are reduced to these two for each checkpoint and block.
    The last silence is open if it lasts to the latest pass of all.
    """
    blocks = passes.groupBy("card", F.floor(F.col("time") / min_silence).alias("_block")).agg(
        F.min("time").alias("first"), F.max("time").alias("last_time"))
    following = F.lead("first").over(Window.partitionBy("card").orderBy("_block"))
    data_end = passes.select(F.max("time")).scalar()
    return blocks.select("card", "last_time", following.alias("next_time")).withColumn(
        "silent_seconds", F.coalesce("next_time", data_end) - F.col("last_time")).where(F.col("silent_seconds") > min_silence)
