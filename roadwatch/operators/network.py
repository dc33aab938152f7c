"""The network of observed trips between checkpoints, and the quickest ways through it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def links(trips: DataFrame) -> DataFrame:
    """``from_card, to_card, seconds``: the median duration of the trips from one checkpoint to another."""
    return trips.groupBy("from_card", "to_card").agg(F.percentile("seconds", F.lit(0.5)).alias("seconds"))


def busiest(passes: DataFrame, count: int = 10) -> DataFrame:
    """The checkpoints with the most passes; of equally busy ones, the smaller."""
    return passes.groupBy("card").count().orderBy(F.desc("count"), "card").limit(count).select("card")


def reach_times(links: DataFrame, starts: DataFrame, folder: str) -> DataFrame:
    """``start, card, seconds, links``: the quickest way from each start to every checkpoint that it leads to.

    Of equally quick ways, the one of the fewest links counts.  Each round
    follows the links from the checkpoints that the last round reached sooner,
    until there are none.  A round's result is a table of its own in
    ``folder``, so plans stay short and lost executors cost one round at most.
    A row for each start and checkpoint is kept, and no list of ways.
    """
    spark = links.sparkSession
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    way = F.struct("seconds", "links")
    here = F.col("card").alias("start"), "card", F.lit(0.0).alias("seconds"), F.lit(0).cast("long").alias("links")
    best = starts.select(*here, F.lit(True).alias("sooner"))
    done = 0
    while True:
        best.write.parquet(f"{folder}/round={done}")
        best = spark.read.parquet(f"{folder}/round={done}")
        sooner = best.where("sooner")
        if sooner.isEmpty():
            return best.drop("sooner")
        step = F.struct((sooner["seconds"] + links["seconds"]).alias("seconds"), (sooner["links"] + 1).alias("links"))
        reached = sooner.join(links, sooner["card"] == links["from_card"]).groupBy("start", F.col("to_card").alias("card")).agg(
            F.min(step).alias("new"))
        both = best.select("start", "card", way.alias("old")).join(reached, ["start", "card"], "full")
        best = both.withColumn("sooner", F.col("old").isNull() | F.coalesce(F.col("new") < F.col("old"), F.lit(False))).select(
            "start", "card", F.when(F.col("sooner"), F.col("new")).otherwise(F.col("old")).alias("way"), "sooner").select(
            "start", "card", "way.*", "sooner")
        done += 1
