"""Expected passes per checkpoint and hour of a coming day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.temporal import SECONDS_PER_DAY, day_index


def hourly_forecast(passes: DataFrame, day: dt.date, half_life: float = 28.0, same_weekday: float = 2.0,
                    profile_days: float = 14.0) -> DataFrame:
    """``card, hour, forecast``: 24 rows for each checkpoint with a pass before ``day`` (UTC).

    The forecast is a weighted mean over all days since the first pass.  A day
    weighs half as much for each ``half_life`` days of age, and
    ``same_weekday`` times as much if it is the same day of the week.  Single
    hours hold few passes, so the mean is drawn towards the checkpoint's daily
    traffic spread like that of all checkpoints, as if ``profile_days`` more
    days had looked like that.
    """
    today = (day - dt.date(1970, 1, 1)).days

    def weight(age: Column) -> Column:
        return F.pow(F.lit(0.5), age / half_life) * F.when(age % 7 == 0, same_weekday).otherwise(1.0)

    past = passes.where(F.col("time") < today * SECONDS_PER_DAY).select(
        "card", (F.lit(today) - day_index("time")).alias("age"), F.floor(F.pmod("time", F.lit(SECONDS_PER_DAY)) / 3600).cast("int").alias("hour"))
    hours = past.groupBy("card", "hour", "age").count().groupBy("card", "hour").agg(F.sum(F.col("count") * weight(F.col("age"))).alias("n"))
    days = past.agg(F.explode(F.sequence(F.lit(1), F.max("age"))).alias("age")).agg(F.sum(weight(F.col("age")))).scalar()
    # One row for each hour of the day, so 24 at most.
    profile = hours.groupBy("hour").agg(F.sum("n").alias("all"))
    profile = profile.select("hour", (F.col("all") / profile.agg(F.sum("all")).scalar()).alias("share"))
    cards = hours.groupBy("card").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"))
    every = cards.select("card", "total", "by_hour", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    usual = F.col("total") / days * F.coalesce("share", F.lit(0.0))
    own = F.coalesce(F.col("by_hour")[F.col("hour")], F.lit(0.0))
    return every.join(F.broadcast(profile), "hour", "left").select(
        "card", "hour", ((own + profile_days * usual) / (days + profile_days)).alias("forecast"))
