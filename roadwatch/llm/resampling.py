"""Draw documents that resemble a target collection, by importance resampling.

Words are hashed into buckets.  A bucket's gain says how much more common it is
in the target than in the documents; a document weighs as much as its words'
gains.  Adding Gumbel noise and taking the highest scores draws without
replacement in proportion to the exponential of the weights.

The cutoff is found without sorting everything: a quantile sketch gives a narrow
bracket of scores, exact counts outside it tell whether the cutoff lies within
(else it is widened), and only the bracket's rows are sorted for it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from roadwatch.llm.storage import stored
from roadwatch.llm.texts import text_runs
from roadwatch.llm.words import Words, words

BUCKETS = 10_000
# Ranks of the quantile sketch are off by at most one part in so many.
SKETCH = 10_000
# Words are ASCII letters and digits and whatever isn't ASCII; other bytes become spaces.
_LETTERS = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def _bucket_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of texts, and the bucket of each distinct one."""
    filled = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = filled.buffers()
    places = np.frombuffer(offsets, np.int32)[filled.offset:filled.offset + len(filled) + 1]
    letters = memoryview(data or b"")[places[0]:places[-1]].tobytes().translate(_LETTERS)
    found = words(pa.Array.from_buffers(pa.string(), len(filled), [None, pa.py_buffer(places - places[0]), pa.py_buffer(letters)]))
    return found, np.array([zlib.crc32(w) % BUCKETS for w in found.distinct.cast(pa.binary()).to_pylist()], np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in text_runs(batches, "text"):
        found, buckets = _bucket_words(batch.column("text"))
        counts += np.bincount(buckets[found.codes], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def bucket_counts(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """How many words of all texts fall into each bucket."""
    partial = docs.select(docs[text_column].alias("text")).mapInArrow(_count_buckets, "bucket long, n long")
    found = partial.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the source, rounded down."""
    s, t = source.sum().item() + BUCKETS, target.sum().item() + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(source.tolist(), target.tolist())])


def _weigh(gain: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_runs(batches, "text"):
            found, buckets = _bucket_words(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(found.offsets)), pa.array(found.sums(gain[buckets]))], ["id", "n_features", "weight"])
    return weigh


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _ranked(rows: DataFrame, before: int) -> DataFrame:
    """Rows with ``rank`` by falling score and rising id, counted on from ``before``.

    Each task numbers its range of scores; only the ranges' sizes are summed up.
    """
    placed = stored(rows.orderBy(F.desc("score"), F.asc_nulls_last("id")).withColumn("_place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftrightunsigned("_place", 33).alias("_part")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("_size"))
    earlier = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(earlier, F.lit(0)).alias("_start"))
    rank = F.col("_start") + F.col("_place").bitwiseAND(2**33 - 1) + 1 + before
    return placed.withColumn("_part", part).join(starts, "_part").select(*rows.columns, rank.alias("rank"))


def _bracket(scores: DataFrame, wanted: int, total: int) -> tuple[int, int, int]:
    """Lowest and highest score between which the ``wanted``-th highest lies, and how many are above."""
    share, margin = 1 - wanted / total, 2 / SKETCH
    low, high = scores.select(F.percentile_approx("score", [max(0.0, share - margin), min(1.0, share + margin)], SKETCH)).first()[0]
    while True:
        above, within = scores.select(
            F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + within:
            return low, high, above
        width = high - low + 1
        low, high = (low, high + width) if above >= wanted else (low - width, high)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least: int = 20, seed: int = 2024,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with ``least`` words or more, to resemble the texts of ``target``.

    Returns ``id, n_features, weight, score, rank`` for every document; the
    rank (from 1) is null if it isn't drawn.  Equal scores are taken by
    rising id, null ids last.  A null text has no words and weighs 0; other
    columns play no part.  An empty target only makes common words weigh less.
    """
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    gain = gains(bucket_counts(texts), bucket_counts(target, text_column))
    kind = texts.schema["id"].dataType.simpleString()
    weighed = texts.mapInArrow(_weigh(gain), f"id {kind}, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(seed)), "weights")
    eligible, none = scored.where(F.col("n_features") >= least), F.lit(None).cast("long").alias("rank")
    total = eligible.count()
    wanted = percent * total // 100
    if not wanted:
        return scored.select("*", none)
    low, high, above = _bracket(eligible, wanted, total)
    score = F.col("score")
    middle = _ranked(eligible.where(score.between(low, high)), above)
    rest = scored.where((F.col("n_features") < least) | (score < low)).select("*", none)
    return _ranked(eligible.where(score > high), 0).unionByName(rest).unionByName(
        middle.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))))
