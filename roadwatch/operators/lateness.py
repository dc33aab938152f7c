"""Which passes come too late for their day, judged in short slices of arrival time.

A day closes once a pass arrives whose event time is ``lateness`` seconds or more
past the day's end; passes of that day that arrive in a later slice are dropped.
What closes the days is kept as a small table: for each last day that some slice
closes, the first slice that does.  So the outcome doesn't depend on how many
slices a micro-batch holds, as long as the topic comes in order of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from roadwatch.functions.temporal import SECONDS_PER_DAY, day_index

CLOSING_SCHEMA = T.StructType([T.StructField("upto", T.LongType()), T.StructField("slice", T.LongType())])


def _slice(seconds: int) -> Column:
    return F.floor(F.unix_micros("arrival_time") / F.lit(seconds * 1_000_000))


def closings(passes: DataFrame, lateness: int = SECONDS_PER_DAY, slice_seconds: int = 5) -> DataFrame:
    """``upto, slice``: the first slice in which every day up to number ``upto`` closes."""
    upto = F.floor((F.col("time") - lateness) / SECONDS_PER_DAY) - 1
    return passes.groupBy(upto.alias("upto")).agg(F.min(_slice(slice_seconds)).alias("slice"))


def in_time(passes: DataFrame, closed: DataFrame, slice_seconds: int = 5) -> DataFrame:
    """Passes that arrive no later than the slice in which their day closes."""
    number = day_index("time").cast("long")
    days = passes.select(number.alias("upto")).distinct().withColumn("slice", F.lit(None).cast("long"))
    # A slice closes all days before, so each day takes the least slice of its own and later rows.  One row per day.
    later = Window.orderBy(F.desc("upto"), F.asc_nulls_last("slice")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = closed.select("upto", "slice").unionByName(days).select("upto", "slice", F.min("slice").over(later).alias("_end")).where(
        "slice is null").select(F.col("upto").alias("_day"), "_end")
    found = passes.withColumn("_day", number).join(ends, "_day")
    return found.where(F.col("_end").isNull() | (_slice(slice_seconds) <= F.col("_end"))).select(*passes.columns)
