"""Daily totals maintained by merging runs into stored totals.

Runs are cut by the UTC date on which passes were received.  A run counts
its passes per event day and checkpoint and writes them as the partition of
its received date, replacing that partition if the date was run before.
Totals are the sum over received dates, so runs may come in any order and
any number of times.  The partition folders are the record of which
received dates were merged; ``merged_dates`` lists them with their row
counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions.temporal import event_day
from roadwatch.operators import store

_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("card", T.LongType()),
        T.StructField("passes", T.LongType()),
        T.StructField("received_date", T.DateType()),
    ]
)


def received_date():
    return event_day(F.unix_seconds(F.col("received_at")))


def merge_received(history: DataFrame, table: str, dates: list | None = None) -> None:
    """Merge the runs of ``dates`` (default: every received date present).

    All selected dates are counted in one job; each date's partition is
    replaced on its own, exactly as if the dates were run one by one.
    """
    rows = history.withColumn("received_date", received_date())
    if dates is not None:
        # Also as a range of the stored column, which prunes the scan.
        first = dt.datetime.combine(min(dates), dt.time(), dt.timezone.utc)
        end = dt.datetime.combine(max(dates), dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
        rows = rows.where((F.col("received_at") >= first) & (F.col("received_at") < end))
        rows = rows.where(F.col("received_date").isin(list(dates)))
    counts = rows.groupBy("received_date", event_day("time").alias("day"), "card").agg(
        F.count(F.lit(1)).alias("passes")
    )
    (
        counts.select("day", "card", "passes", "received_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("received_date")
        .parquet(table)
    )


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    rows = store.read_batches(spark, table, _SCHEMA)
    return store.sum_merge(rows, ["day", "card"], ["passes"]).select("day", "card", "passes")


def merged_dates(spark: SparkSession, table: str) -> DataFrame:
    rows = store.read_batches(spark, table, _SCHEMA)
    return rows.groupBy("received_date").agg(F.sum("passes").alias("passes"))


__all__ = ["merge_received", "read_totals", "merged_dates"]
