"""The watchlist, kept as an edit log of ``add`` / ``remove`` edits.

Edits apply in ``(edited_at, edit_id)`` order.  After an ``add`` the plate
is listed and after a ``remove`` it is not, whatever it was before (adding a
listed plate or removing an unlisted one changes nothing).  Plates compare
exactly as stored: no trimming, case kept.

* ``snapshot`` -- the listed plates at one instant (an aggregate per plate)
* ``intervals`` -- the listing periods of every plate, for audits and for
  matching each pass against the list as it stood when the pass arrived
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def snapshot(edits: DataFrame, as_of=None) -> DataFrame:
    """Listed plates at ``as_of`` (default: after the last edit)."""
    if as_of is not None:
        edits = edits.where(F.col("edited_at") <= as_of)
    last = edits.groupBy("car").agg(F.max(F.struct("edited_at", "edit_id", "action")).alias("last"))
    return last.where(F.col("last.action") == "add").select("car")


def intervals(edits: DataFrame) -> DataFrame:
    """Listing periods: ``from_edit_id, car, listed_from, listed_until``.

    A period starts at an ``add`` whose plate was not listed just before and
    ends at the next ``remove`` of that plate (null while still listed).
    Periods that meet at one instant are kept apart.
    """
    ordered = Window.partitionBy("car").orderBy("edited_at", "edit_id")
    later = ordered.rowsBetween(1, Window.unboundedFollowing)
    marked = edits.select(
        "car",
        "edit_id",
        "edited_at",
        "action",
        F.lag("action").over(ordered).alias("prev_action"),
        F.min(
            F.when(F.col("action") == "remove", F.struct("edited_at", "edit_id"))
        ).over(later).alias("next_remove"),
    )
    starts = marked.where(
        (F.col("action") == "add")
        & (F.col("prev_action").isNull() | (F.col("prev_action") != "add"))
    )
    return starts.select(
        F.col("edit_id").alias("from_edit_id"),
        "car",
        F.col("edited_at").alias("listed_from"),
        F.col("next_remove.edited_at").alias("listed_until"),
    )
