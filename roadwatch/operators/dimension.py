"""The stored checkpoint dimension, upserted one load at a time.

Each load writes a new version of the table (``version=N``), computed from
the previous version and the load's lines, so a job never overwrites the
data it reads, and a failed load leaves the previous version intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadwatch.operators import store
from roadwatch.sources.checkpoint_file import merge_load

DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("card", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("load_id", T.IntegerType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def current(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of the stored dimension (empty before the first load)."""
    version = store.latest_version(spark, table)
    if version is None:
        return spark.createDataFrame([], DIMENSION_SCHEMA)
    return store.read_version(spark, table, version, DIMENSION_SCHEMA)


def load_into(spark: SparkSession, feed: DataFrame, table: str) -> int:
    """Upsert the lines of ``feed`` into the stored dimension; returns the new version."""
    version = store.latest_version(spark, table)
    merged = merge_load(current(spark, table), feed)
    new_version = 1 if version is None else version + 1
    store.write_version(merged.select(*DIMENSION_SCHEMA.fieldNames()), table, new_version)
    return new_version
