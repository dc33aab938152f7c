"""Batch readers for the stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a tables
folder (a single file or a folder of part files).  Readers return plain
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_glob(tables_dir: str, name: str) -> str:
    """A glob naming exactly the table's path, file or folder.

    File stream sources need a folder or a glob; the braces make the exact
    path a one-alternative glob, which works for both layouts.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def pass_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed passes: the nine pass fields plus ``received_at``."""
    return read_table(spark, tables_dir, "pass_history")


def pass_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw pass topic: ``topic, kafka_partition, kafka_offset, arrival_time, value``."""
    return read_table(spark, tables_dir, "pass_messages")


def checkpoint_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoint location file lines: ``load_id, line_no, loaded_at, line``."""
    return read_table(spark, tables_dir, "checkpoint_feed")


def watchlist_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist edit log: ``edit_id, edited_at, car, action, note``."""
    return read_table(spark, tables_dir, "watchlist_edits")
