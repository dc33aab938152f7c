"""Shuffles whose tasks stay small however large the table is."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task sorts or groups: some 150 MB.
TASK_ROWS = 500_000


def spread(rows: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Shuffle ``rows`` by ``keys`` into partitions of about ``TASK_ROWS`` each; ``total`` is about their number.

    ``spark.sql.shuffle.partitions`` is fixed, so tasks would grow with the
    table.  It still holds where it gives more partitions.
    """
    parts = -(-total // TASK_ROWS)
    if parts > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(parts, *keys)
    return rows.repartition(*keys)
