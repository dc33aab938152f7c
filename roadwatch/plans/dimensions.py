"""Jobs over the checkpoint location file and the watchlist edit log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import dimension
from roadwatch.session import run_dir
from roadwatch.sources import checkpoint_file, tables, watchlist

# Instant at which the dimension is replayed by default.
DIMENSION_AS_OF = datetime(2024, 3, 10, tzinfo=timezone.utc)


def checkpoint_dimension_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dimension after all loads were upserted into it: one row per
    checkpoint, the last valid line in ``(load_id, line_no)`` order."""
    table = run_dir(spark, "checkpoint_dimension")
    dimension.load_into(spark, tables.checkpoint_feed(spark, tables_dir), table)
    return dimension.current(spark, table)


def checkpoint_dimension_as_of(spark: SparkSession, tables_dir: str, as_of=DIMENSION_AS_OF) -> DataFrame:
    """The dimension built only from loads in effect at ``as_of``."""
    feed = tables.checkpoint_feed(spark, tables_dir)
    return checkpoint_file.checkpoint_dimension(feed, as_of=F.lit(as_of))


def checkpoint_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the location file that cannot give a location, with a reason."""
    return checkpoint_file.line_rejects(tables.checkpoint_feed(spark, tables_dir))


def watchlist_snapshot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Plates listed at ``as_of`` (default: after the latest edit)."""
    edits = tables.watchlist_edits(spark, tables_dir)
    return watchlist.snapshot(edits, F.lit(as_of) if as_of is not None else None)


def watchlist_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing periods of every plate, for auditing hits."""
    return watchlist.intervals(tables.watchlist_edits(spark, tables_dir))
