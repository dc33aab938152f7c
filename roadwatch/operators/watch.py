"""Matching passes against the watchlist and building sighting trails."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.encoding import encode_pass
from roadwatch.operators.routes import UNREAD


def hits(passes: DataFrame, plates: DataFrame) -> DataFrame:
    """Passes whose plate exactly equals a listed plate (a semi-join).

    Repeats are kept; null plates never match.
    """
    return passes.join(plates.select("car").distinct(), "car", "left_semi")


def hits_at_arrival(passes: DataFrame, periods: DataFrame, at: str = "arrival_time") -> DataFrame:
    """Passes whose plate was listed at instant column ``at``.

    ``periods`` are listing periods (``car, listed_from, listed_until``); a
    plate's periods never overlap, so each pass matches at most once.
    """
    per = periods.select("car", "listed_from", "listed_until").alias("w")
    p = passes.alias("p")
    cond = (
        (F.col("p.car") == F.col("w.car"))
        & (F.col("w.listed_from") <= F.col(f"p.{at}"))
        & (F.col("w.listed_until").isNull() | (F.col(f"p.{at}") < F.col("w.listed_until")))
    )
    return p.join(per, cond, "left_semi")


def _compared(plate: str):
    """A plate without the spaces around it and with a-z as capitals."""
    return F.translate(F.trim(plate), string.ascii_lowercase, string.ascii_uppercase)


def _shortened(form: str):
    """A text and all texts that lack one of its characters.

    Two texts that differ by one character replaced, inserted or deleted have one of these in common.
    """
    places = F.sequence(F.lit(1), F.greatest(F.length(form), F.lit(1)))
    without = F.transform(places, lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form))))
    return F.explode(F.array_distinct(F.concat(F.array(F.col(form)), without)))


def near_plates(passes: DataFrame, plates: DataFrame) -> DataFrame:
    """Plates read that differ from a listed one by a character at most, or only in spelling.

    Both sides are joined on what is left without one character, so that no
    plate meets all others.  ``distance`` is 0 if only case or the spaces
    around a plate differ.  Plates equal as stored are hits and left out.
    """
    read = passes.where(F.trim("car") != UNREAD).groupBy(F.col("car").alias("read_as")).agg(
        F.count(F.lit(1)).alias("passes"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    read = read.withColumn("_read", _compared("read_as"))
    listed = plates.select("car").distinct().withColumn("_listed", _compared("car"))
    pairs = read.withColumn("_part", _shortened("_read")).join(listed.withColumn("_part", _shortened("_listed")), "_part")
    near = pairs.where("car != read_as").withColumn("distance", F.levenshtein("_listed", "_read")).where("distance <= 1")
    return near.select("car", "read_as", "distance", "passes", "first_time", "last_time").distinct()


def trail_entries(hit_rows: DataFrame) -> DataFrame:
    """One trail entry per hit: ``car, time, payload`` (JSON of the nine fields)."""
    return hit_rows.select("car", "time", encode_pass().alias("payload"))


def trails(entries: DataFrame) -> DataFrame:
    """Per plate: entries newest first, the number of sightings, first and last time.

    Order among equal times follows the payload text, descending.
    """
    ordered = F.sort_array(F.collect_list(F.struct("time", "payload")), asc=False)
    return entries.groupBy("car").agg(
        F.transform(ordered, lambda e: e["payload"]).alias("trail"),
        F.count(F.lit(1)).alias("sightings"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def first_last_seen(plates: DataFrame, hit_rows: DataFrame) -> DataFrame:
    """Per listed plate: sightings, distinct checkpoints, first and last pass.

    When several passes share the first (or last) time, the greatest card is
    reported.  Plates never seen get zero counts and nulls.  The per-plate
    figures are partial aggregates, so a very frequent plate is combined
    inside each task.
    """
    seen = hit_rows.groupBy("car").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.size(F.collect_set("card")).cast("long").alias("checkpoints"),
        F.min(F.struct(F.col("time"), (-F.col("card")).alias("neg_card"))).alias("first"),
        F.max(F.struct("time", "card")).alias("last"),
    )
    return plates.select("car").distinct().join(seen, "car", "left").select(
        "car",
        F.coalesce("sightings", F.lit(0)).cast("long").alias("sightings"),
        F.coalesce("checkpoints", F.lit(0)).cast("long").alias("checkpoints"),
        F.col("first.time").alias("first_time"),
        (-F.col("first.neg_card")).alias("first_card"),
        F.col("last.time").alias("last_time"),
        F.col("last.card").alias("last_card"),
    )
