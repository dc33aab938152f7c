"""Exports in the serving store's key format, plus key expiry.

Keys join a prefix, a period label and an entity id with a separator.
Values are decimal text.  Expiry is a ``ttl_seconds`` column; a key is live
while its last write plus the ttl is after the instant asked about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.keys import serving_key
from roadwatch.functions.temporal import format_epoch

DAY_TTL_SECONDS = 86400


def _day_text(col: str = "day"):
    return F.date_format(F.col(col), "yyyy-MM-dd")


def daily_flow_keys(flow: DataFrame, prefix: str = "card_day_flow", sep: str = "|",
                    ttl: int = DAY_TTL_SECONDS) -> DataFrame:
    """``prefix|yyyy-MM-dd:card`` -> passes (the day and card joined by ``:``)."""
    key = F.concat(F.lit(prefix), F.lit(sep), _day_text(), F.lit(":"), F.col("card").cast("string"))
    return flow.select(
        key.alias("key"),
        F.col("passes").cast("string").alias("value"),
        F.lit(ttl).cast("long").alias("ttl_seconds"),
    )


def sliding_flow_keys(flow: DataFrame, prefix: str = "card_window_flow", sep: str = "|") -> DataFrame:
    """``prefix|yyyy-MM-dd:HH:mm|card`` -> passes; these keys never expire."""
    label = format_epoch(F.unix_seconds("window_end"), "yyyy-MM-dd:HH:mm")
    return flow.select(
        serving_key(prefix, sep, label, F.col("card")).alias("key"),
        F.col("passes").cast("string").alias("value"),
    )


def road_vehicle_keys(roster: DataFrame, sep: str = "|", count_prefix: str = "road_day_flow",
                      set_prefix: str = "road_day_cars", ttl: int = DAY_TTL_SECONDS) -> DataFrame:
    """Per road and day: the count key and value, and the set key and plate set."""
    return roster.select(
        serving_key(count_prefix, sep, _day_text(), F.col("road_id")).alias("count_key"),
        serving_key(set_prefix, sep, _day_text(), F.col("road_id")).alias("set_key"),
        F.col("vehicles").cast("string").alias("vehicles"),
        F.col("cars"),
        F.lit(ttl).cast("long").alias("ttl_seconds"),
    )


def speed_window_hashes(speed: DataFrame, prefix: str = "road_speed", sep: str = "|",
                        ttl: int = DAY_TTL_SECONDS) -> DataFrame:
    """``prefix|yyyy-MM-dd:HH:mm:ss|road`` -> {avgSpeed, sumCar}."""
    label = format_epoch(F.unix_seconds("window_end"), "yyyy-MM-dd:HH:mm:ss")
    fields = F.create_map(
        F.lit("avgSpeed"), F.col("avg_speed").cast("string"),
        F.lit("sumCar"), F.col("passes").cast("string"),
    )
    return speed.select(
        serving_key(prefix, sep, label, F.col("road_id")).alias("key"),
        fields.alias("fields"),
        F.lit(ttl).cast("long").alias("ttl_seconds"),
    )


def trail_lists(trails: DataFrame, prefix: str = "watch", sep: str = "|") -> DataFrame:
    """``prefix|plate`` -> the newest-first trail; these keys never expire."""
    return trails.select(
        F.concat(F.lit(prefix), F.lit(sep), F.col("car")).alias("key"),
        F.col("trail").alias("entries"),
    )


def live_keys(table: DataFrame, as_of, ttl: int = DAY_TTL_SECONDS, written: str = "last_write") -> DataFrame:
    """Rows whose last write is within ``ttl`` seconds before ``as_of`` (exclusive)."""
    cutoff = F.unix_micros(F.col(written)) + F.lit(ttl * 1_000_000)
    return table.where(cutoff > F.unix_micros(as_of))
