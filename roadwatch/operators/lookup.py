"""Locating passes at their checkpoint (a many-to-one lookup join)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ON_MISSING = ("keep", "drop", "error")


class UnknownCheckpointError(RuntimeError):
    """Raised under ``on_missing='error'`` when a pass names an unlisted checkpoint."""


def locate(passes: DataFrame, dimension: DataFrame, on_missing: str = "keep") -> DataFrame:
    """Add ``lon`` and ``lat`` of each pass's checkpoint.

    ``on_missing``: ``keep`` (null location), ``drop`` (leave the pass out) or
    ``error`` (raise before anything is returned, so nothing is written).
    Spark broadcasts the dimension if it is small enough.
    """
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}")
    dim = dimension.select("card", "lon", "lat")
    if on_missing == "error":
        unknown = passes.select("card").join(dim.select("card"), "card", "left_anti")
        if not unknown.isEmpty():
            sample = [r.card for r in unknown.distinct().limit(5).collect()]
            raise UnknownCheckpointError(f"passes name checkpoints without a location: {sample}")
    how = "left" if on_missing == "keep" else "inner"
    return passes.join(dim, "card", how).select(*passes.columns, "lon", "lat")


def locate_as_of(passes: DataFrame, history: DataFrame, at: str = "arrival_time",
                 on_missing: str = "keep") -> DataFrame:
    """Add the location each checkpoint had at instant column ``at``.

    ``history`` is a type-2 history (``card, lon, lat, valid_from,
    valid_until``); the equi-join on ``card`` with a range condition finds at
    most one row per pass, since a checkpoint's periods do not overlap.
    """
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}")
    hist = history.select("card", "lon", "lat", "valid_from", "valid_until")
    p = passes.alias("p")
    h = hist.alias("h")
    cond = (
        (F.col("p.card") == F.col("h.card"))
        & (F.col("h.valid_from") <= F.col(f"p.{at}"))
        & (F.col("h.valid_until").isNull() | (F.col(f"p.{at}") < F.col("h.valid_until")))
    )
    joined = p.join(h, cond, "left").select("p.*", F.col("h.lon").alias("lon"), F.col("h.lat").alias("lat"))
    if on_missing == "keep":
        return joined
    if on_missing == "drop":
        return joined.where(F.col("lon").isNotNull())
    unknown = joined.where(F.col("lon").isNull())
    if not unknown.isEmpty():
        raise UnknownCheckpointError("passes name checkpoints without a location at their arrival")
    return joined
