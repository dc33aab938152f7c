"""Exact search for the vectors of the greatest inner product, with an index of pivot distances.

Every vector is keyed by its nearest pivot and its distance from it, and the
index holds them in that order, in blocks (annuli around a pivot).  By the
triangle inequality no vector of a block is nearer to a query than the
difference of their distances from the pivot, which bounds the inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.storage import stored

PIVOTS = 32
BLOCK = 1024
# Queries are answered in blocks, each sent whole to every task: at most some MB.
QUERIES = 4096


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        out[row, : len(vector)] = vector
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _key(pivots: np.ndarray):
    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            far = _distances(_matrix(rows["vector"], pivots.shape[1]), pivots)
            yield rows.assign(pivot=far.argmin(axis=1).astype(np.int32), distance=far.min(axis=1))
    return key


def _block(width: int):
    def block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for pivot, own in rows.groupby("pivot"):
                for start in range(0, len(own), BLOCK):
                    part = own.iloc[start:start + BLOCK].sort_values("id", kind="stable")
                    vectors = _matrix(part["vector"], width)
                    yield pd.DataFrame({
                        "pivot": [pivot], "near": [part["distance"].min()], "far": [part["distance"].max()],
                        "longest": [(vectors**2).sum(axis=1).max()], "ids": [part["id"].to_numpy(np.int64).tobytes()],
                        "vectors": [vectors.tobytes()]})
    return block


def _merge(best: tuple[np.ndarray, np.ndarray, np.ndarray], query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int):
    """The ``k`` best of each query: greatest score first, then smallest id."""
    query, ids, scores = (np.append(a, b) for a, b in zip(best, (query, ids, scores), strict=True))
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[rank < k], scores[rank < k]


def _search(query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int):
    away, squares = _distances(queries, pivots), (queries**2).sum(axis=1)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        least = np.full(len(queries), -np.inf)  # the k-th best score so far
        for rows in batches:
            # The annuli nearest to the queries first: they raise the bounds soonest.
            for row in rows.sort_values("near").itertuples():
                gap = np.maximum(np.maximum(row.near - away[:, row.pivot], away[:, row.pivot] - row.far), 0)
                # Twice the inner product is the sum of both squares less the squared distance.
                bound = (squares + row.longest - gap**2) / 2
                open_ = np.flatnonzero(bound * (1 + 1e-9) + 1e-6 * (1 + squares + row.longest) >= least)
                if not len(open_):
                    continue
                ids = np.frombuffer(row.ids, np.int64)
                scores = queries[open_] @ np.frombuffer(row.vectors).reshape(len(ids), -1).T
                one, other = np.nonzero((scores >= least[open_, None]) & (ids != query_ids[open_, None]))
                best = _merge(best, open_[one], ids[other], scores[one, other], k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == k)
                least[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        yield pd.DataFrame({"query_id": query_ids[best[0]], "id": best[1], "score": best[2]})
    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors of the greatest inner product with each query, itself (by id) left out.

    Both tables hold ``id`` (long) and ``vector`` (array of doubles, without
    nulls; of whole numbers, if scores are to be exact).  Shorter vectors count
    as filled up with zeros.  Ties go to the smaller id; if there are fewer
    vectors, all are returned.  Returns ``query_id, rank, id, score``.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("id is not null and vector is not null").select("id", "vector")
    queries = queries.where("id is not null and vector is not null").select("id", "vector")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(width, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toPandas()
    if not len(chosen):
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    pivots = _matrix(chosen["vector"], width)
    keyed = vectors.mapInPandas(_key(pivots), "id long, vector array<double>, pivot int, distance double")
    # The id is part of the order, so that equal vectors don't all meet in one task.
    ordered = keyed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
    index = stored(ordered.mapInPandas(
        _block(width), "pivot int, near double, far double, longest double, ids binary, vectors binary"), "pivot_index")
    part = F.pmod(F.xxhash64("id"), F.lit(-(-queries.count() // QUERIES) or 1))
    asked = stored(queries.withColumn("part", part), "queries")
    found = []
    for number in range(-(-asked.count() // QUERIES) or 1):
        block = asked.where(F.col("part") == number).toPandas()
        search = _search(block["id"].to_numpy(np.int64), _matrix(block["vector"], width), pivots, k)
        found.append(index.mapInPandas(search, "query_id long, id long, score double"))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
