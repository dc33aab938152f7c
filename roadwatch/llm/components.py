"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``): the smallest id that can be reached.

    Union-find as joins: in each round every node takes the least root among
    its neighbours' roots, then roots are followed once more, so that paths
    halve.  Rounds end when no root changes; each is a stored table, and only
    the number of changes comes to the driver.
    """
    edges = stored(links.where("a <> b").select("a", "b").unionByName(
        links.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "component_edges")
    roots = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "id"),
                   "component_roots")
    while True:
        near = edges.join(roots.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near.withColumnRenamed("a", "id"), "id").select(
            "id", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("id").alias("root"), F.col("root").alias("above"))
        new = stored(lower.join(above, "root", "left").select(
            "id", "old", F.least("root", F.coalesce("above", "root")).alias("root")), "component_roots")
        changed = new.where("root <> old").limit(1).count()
        roots = new.select("id", "root")
        if not changed:
            return roots.withColumnRenamed("root", "component")
