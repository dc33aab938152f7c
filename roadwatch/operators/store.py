"""Keyed result tables on plain Parquet, written once per micro-batch.

Parquet has no MERGE, so a stateful job writes each micro-batch's changes
under ``batch_id=N`` and the merge rule is applied on read:

* additive counters -- sum of the per-batch deltas per key
* sets              -- union of the per-batch new members
* upserts           -- the greatest row per key by an explicit order

Writing a batch uses dynamic partition overwrite, so writing batch ``N``
again (a retry after a failure, or a restart that replays the last batch)
replaces its first write instead of adding to it.  That makes every sink
idempotent per batch id, which together with the stream checkpoint gives
exactly-once results.

A snapshot or version that replaces earlier data is written to a folder of its
own first.  It counts only once a one-row file names that folder, written last
and in one piece, so a write that was cut short is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as batch ``batch_id`` of ``table``, replacing any earlier write of it."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(table)
    )


def _only_missing(error: AnalysisException) -> None:
    """A table not written yet is empty; any other fault is raised."""
    if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
        raise error


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        _only_missing(error)
        return spark.createDataFrame([], schema)


_PUBLISHED = T.StructType([T.StructField("number", T.LongType()), T.StructField("folder", T.StringType())])


# A leading underscore hides these folders from reads of the table itself.
def _publish(spark: SparkSession, table: str, number: int, folder: str) -> None:
    """Make ``folder`` the data of snapshot or version ``number``."""
    spark.createDataFrame([(int(number), folder)], _PUBLISHED).coalesce(1).write.mode("append").parquet(f"{table}/_published")


def _published(spark: SparkSession, table: str, number: int | None = None) -> tuple[int, str] | None:
    """Number and folder of what was published last, or as ``number``."""
    rows = _read(spark, f"{table}/_published", _PUBLISHED)
    if number is not None:
        rows = rows.where(F.col("number") == number)
    found = rows.agg(F.max(F.struct("number", "folder"))).first()[0]
    return None if found is None else (found["number"], found["folder"])


def latest_snapshot(spark: SparkSession, table: str) -> int | None:
    """Batch id up to which ``table`` was compacted, or None."""
    found = _published(spark, table)
    return found and found[0]


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All batches of ``table``; an empty frame of ``schema`` if nothing was written yet.

    ``schema`` lists the data columns plus the partition columns (``batch_id``
    last), so reads never infer a schema and pruning applies to partitions.
    After a compaction, the snapshot stands for every batch up to its id and
    only later batches are read beside it.
    """
    rows = _read(spark, table, schema)
    found = _published(spark, table)
    if found is None:
        return rows
    upto, folder = found
    snap = _read(spark, f"{table}/{folder}", schema)
    return snap.unionByName(rows.where(F.col("batch_id") > F.lit(upto)))


def compact(spark: SparkSession, table: str, schema: T.StructType, merge, upto: int,
            partition_by: tuple[str, ...] = ()) -> None:
    """Fold every batch up to ``upto`` (a committed batch id) into a snapshot.

    ``merge`` is the table's merge rule, returning the data and partition
    columns of ``schema`` (without ``batch_id``); its result must merge with
    later batches by the same rule (sums, unions and greatest rows do).
    Readers take the snapshot instead of the folded batches once it is
    complete; a compaction that was cut short is simply run again, and one
    that was done before changes nothing.  The folded files stay for readers
    that already began.
    """
    done = latest_snapshot(spark, table)
    if done is not None and done >= upto:
        return
    rows = read_batches(spark, table, schema).where(F.col("batch_id") <= F.lit(upto))
    merged = merge(rows).withColumn("batch_id", F.lit(int(upto)).cast("long"))
    cols = [f.name for f in schema.fields]
    folder = f"_snapshot/upto={int(upto)}-{uuid.uuid4().hex}"
    (
        merged.select(*cols)
        .write.mode("overwrite")
        .partitionBy(*partition_by, "batch_id")
        .parquet(f"{table}/{folder}")
    )
    _publish(spark, table, upto, folder)


def with_batch_id(schema: T.StructType, *partition_cols: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(partition_cols) + [T.StructField("batch_id", T.LongType())])


def sum_merge(deltas: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Additive counter merge: per key, the sum of every batch's delta."""
    return deltas.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def latest_version(spark: SparkSession, table: str) -> int | None:
    """Greatest version of a versioned table, or None if empty."""
    found = _published(spark, table)
    return found and found[0]


def write_version(df: DataFrame, table: str, version: int) -> None:
    """Write ``df`` as a new version; earlier versions stay readable."""
    folder = f"version={int(version)}-{uuid.uuid4().hex}"
    df.write.parquet(f"{table}/{folder}")
    _publish(df.sparkSession, table, version, folder)


def read_version(spark: SparkSession, table: str, version: int, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{table}/{_published(spark, table, version)[1]}")
