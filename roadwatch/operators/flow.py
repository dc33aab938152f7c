"""Daily aggregates over passes: flow, distinct vehicles, mean speed.

Passes are never de-duplicated here: there is no pass id, so two identical
rows are two passes.  Counts and sums run as partial (map-side) plus final
hash aggregates, so a checkpoint holding a large share of all passes is
combined inside each task before the shuffle.  Distinct counts shuffle on
``(day, key, car)`` first, which spreads a busy road over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from roadwatch.functions.temporal import event_day


def daily_flow(passes: DataFrame, key: str = "card", tz: str = "UTC") -> DataFrame:
    """Passes per ``key`` per event day: ``day, <key>, passes``."""
    return passes.groupBy(event_day("time", tz).alias("day"), F.col(key)).agg(
        F.count(F.lit(1)).alias("passes")
    )


def daily_mean_speed(passes: DataFrame, key: str = "road_id", tz: str = "UTC") -> DataFrame:
    """Mean speed and pass count per ``key`` per day over passes with a speed.

    Each pass weighs the same: the mean is the summed speed over the count.
    """
    with_speed = passes.where(F.col("speed").isNotNull())
    return with_speed.groupBy(event_day("time", tz).alias("day"), F.col(key)).agg(
        (F.sum("speed") / F.count(F.lit(1))).alias("avg_speed"),
        F.count(F.lit(1)).alias("passes"),
    )


def distinct_visits(passes: DataFrame, key: str = "road_id", tz: str = "UTC") -> DataFrame:
    """Each distinct ``(day, key, car)``; plates compare exactly, nulls skipped."""
    return (
        passes.where(F.col("car").isNotNull())
        .select(event_day("time", tz).alias("day"), F.col(key), "car")
        .distinct()
    )


def daily_vehicles(passes: DataFrame, key: str = "road_id", tz: str = "UTC") -> DataFrame:
    """Exact distinct plates per ``key`` per day; all-null plates give 0."""
    return passes.groupBy(event_day("time", tz).alias("day"), F.col(key)).agg(
        F.count_distinct("car").alias("vehicles")
    )


# Sketch size for approximate distinct plates: 2^12 registers, about 1.6%
# relative standard error and a few kilobytes per group, whatever the volume.
HLL_LG_K = 12


def daily_vehicles_approx(passes: DataFrame, key: str = "road_id", tz: str = "UTC",
                          lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct plates per ``key`` per day with a fixed-size sketch.

    The HLL sketch ignores repeats and input order, and sketches of parts
    merge exactly, so the same estimate comes from any split of the input.
    """
    sketches = daily_vehicle_sketches(passes, key, tz, lg_k)
    return sketches.select("day", key, F.hll_sketch_estimate("sketch").alias("vehicles_approx"))


def daily_vehicle_sketches(passes: DataFrame, key: str = "road_id", tz: str = "UTC",
                           lg_k: int = HLL_LG_K) -> DataFrame:
    """One mergeable HLL sketch of plates per ``(day, key)``."""
    return passes.groupBy(event_day("time", tz).alias("day"), F.col(key)).agg(
        F.hll_sketch_agg("car", lg_k).alias("sketch")
    )


def vehicle_roster(visits: DataFrame, key: str = "road_id") -> DataFrame:
    """Per ``(day, key)``: the plates as an array sorted by code point, and their number.

    ``visits`` must already be distinct (see ``distinct_visits``), so the
    array gathers each plate once.  The array is the requested output, so a
    busy road's roster is as long as its set of plates.
    """
    return visits.groupBy("day", key).agg(
        F.array_sort(F.collect_list("car")).alias("cars"),
        F.count(F.lit(1)).alias("vehicles"),
    )


def top_per_day(flow: DataFrame, k: int = 10, key: str = "card", value: str = "passes") -> DataFrame:
    """The ``k`` largest ``value`` per day; ties go to the smaller ``key``.

    ``rank`` is 1-based and consecutive.  The filter on a row number lets
    Spark keep only the top ``k`` per day inside each task before the
    shuffle (window group limit).
    """
    order = Window.partitionBy("day").orderBy(F.col(value).desc(), F.col(key).asc())
    ranked = flow.select("day", key, value, F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", key, value)
