"""The checkpoint location file: header-less, unquoted ``card,lon,lat`` lines.

The file is loaded several times; each load is identified by ``load_id`` and
takes effect at ``loaded_at``.  Lines are split on commas and each field is
trimmed of spaces and tabs.  A line is valid when it has at least three
fields, the first an integer and the next two decimal numbers; further
fields (a county code, a gate name) are ignored.  Invalid lines change
nothing and go to a quarantine with a reason:

* ``too_few_fields`` -- fewer than three fields (an empty line has one)
* ``bad_number``     -- the id is not an integer or a coordinate not a decimal

The dimension keeps, per checkpoint, the last valid line in
``(load_id, line_no)`` order.  The rule is an aggregate (greatest
``(load_id, line_no)`` per card), so reloading the same lines gives the same
table, and it runs as a partial + final hash aggregate with no sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_BLANKS = " \t"


def _field(fields: Column, i: int) -> Column:
    return F.btrim(F.element_at(fields, i), F.lit(_BLANKS))


def read_location_file(spark, path: str, load_id: int, loaded_at) -> DataFrame:
    """One load of the location file (CSV text, no header, no quoting) as feed rows.

    ``line_no`` follows the file's line order (increasing, not necessarily
    consecutive), which is all the last-line-wins rule needs.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.lit(int(load_id)).alias("load_id"),
        (F.monotonically_increasing_id() + F.lit(1)).alias("line_no"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        F.col("value").alias("line"),
    )


def parse_lines(feed: DataFrame) -> DataFrame:
    """Add ``card, lon, lat`` (null when invalid) and ``reason`` (null when valid)."""
    fields = F.split(F.col("line"), ",", -1)
    n = F.size(fields)
    f1, f2, f3 = (_field(fields, i) for i in (1, 2, 3))
    card = F.when(f1.rlike(_INTEGER), f1.try_cast("long"))
    lon = F.when(f2.rlike(_DECIMAL), f2.try_cast("double"))
    lat = F.when(f3.rlike(_DECIMAL), f3.try_cast("double"))
    enough = n >= 3
    reason = (
        F.when(~enough, F.lit("too_few_fields"))
        .when(card.isNull() | lon.isNull() | lat.isNull(), F.lit("bad_number"))
    )
    return feed.select(
        "load_id",
        "line_no",
        "loaded_at",
        "line",
        F.when(enough, card).alias("card"),
        F.when(enough, lon).alias("lon"),
        F.when(enough, lat).alias("lat"),
        reason.alias("reason"),
    )


def line_rejects(feed: DataFrame) -> DataFrame:
    """Lines that cannot give a location, kept exactly as stored, with a reason."""
    return (
        parse_lines(feed)
        .where(F.col("reason").isNotNull())
        .select("load_id", "line_no", "line", "reason")
    )


def valid_lines(feed: DataFrame) -> DataFrame:
    return (
        parse_lines(feed)
        .where(F.col("reason").isNull())
        .select("card", "lon", "lat", "load_id", "line_no", "loaded_at")
    )


def _last_line_per_card(lines: DataFrame) -> DataFrame:
    win = F.max(F.struct("load_id", "line_no", "lon", "lat", "loaded_at")).alias("w")
    return lines.groupBy("card").agg(win).select(
        "card",
        F.col("w.lon").alias("lon"),
        F.col("w.lat").alias("lat"),
        F.col("w.load_id").alias("load_id"),
        F.col("w.line_no").alias("line_no"),
        F.col("w.loaded_at").alias("loaded_at"),
    )


def checkpoint_dimension(feed: DataFrame, as_of=None) -> DataFrame:
    """One row per checkpoint: the last valid line of all loads (or of loads
    that took effect at or before ``as_of``)."""
    lines = valid_lines(feed)
    if as_of is not None:
        lines = lines.where(F.col("loaded_at") <= as_of)
    return _last_line_per_card(lines)


def merge_load(dimension: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the valid lines of ``feed`` (one or more loads) into a stored
    dimension (``card, lon, lat, load_id, line_no, loaded_at``).

    A checkpoint's row is replaced by a later line, by ``(load_id,
    line_no)``; checkpoints absent from the load keep their row.  Merging
    the same load again changes nothing.
    """
    stored = dimension.select("card", "lon", "lat", "load_id", "line_no", "loaded_at")
    return _last_line_per_card(stored.unionByName(valid_lines(feed)))


def checkpoint_history(feed: DataFrame) -> DataFrame:
    """Location of each checkpoint as a function of time (a type-2 history).

    One row per checkpoint and distinct ``loaded_at`` at which the set of
    loads in effect changes for it: ``card, lon, lat, valid_from,
    valid_until`` (``valid_until`` null for the current row).  A lookup at
    instant ``T`` takes the row with ``valid_from <= T < valid_until``; it
    equals the dimension built from loads with ``loaded_at <= T``.

    The window runs per checkpoint over its loads only, so its size is
    bounded by the number of loads.
    """
    lines = valid_lines(feed)
    # Within one load-time, the greatest (load_id, line_no) of the card wins.
    per_time = lines.groupBy("card", "loaded_at").agg(
        F.max(F.struct("load_id", "line_no", "lon", "lat")).alias("best")
    )
    by_card = Window.partitionBy("card").orderBy("loaded_at")
    upto = by_card.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_time.select(
        "card",
        F.max("best").over(upto).alias("w"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(by_card).alias("valid_until"),
    ).select(
        "card",
        F.col("w.lon").alias("lon"),
        F.col("w.lat").alias("lat"),
        F.col("w.load_id").alias("load_id"),
        "valid_from",
        "valid_until",
    )
