"""Near copies of documents by the words that they share.

SuperMinHash signatures, cut into bands, bring documents together that may be
alike.  Within each group of such documents the full shingle sets are
compared, and what is alike enough is united; groups that meet in a document
become one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.bytehash import mix
from roadwatch.llm.components import components
from roadwatch.llm.shingles import shingle_sets, signatures
from roadwatch.llm.storage import stored
from roadwatch.llm.texts import text_runs

SHINGLE_WORDS = 5
# 25 bands of 5 rows: two documents of a similarity of 0.8 miss each other in
# all bands once in 20,000 times, of 0.85 once in 2 million times.
BANDS, ROWS = 25, 5
SIGNATURE = 127  # the least prime that fills the bands
# Shingles that one task compares at once: some 100 MB with their texts.
GROUP_SHINGLES = 1_000_000
# Bytes of text hashed at once: hashing takes some 40 times as much memory.
RUN_BYTES = 1_000_000


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and hash of each document's shingle set, and the hashes of its bands."""
    for batch in text_runs(batches, "text", RUN_BYTES):
        hashes, offsets = shingle_sets(batch.column("text").to_pylist(), SHINGLE_WORDS)
        sizes = np.diff(offsets)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
        bands = signatures(hashes, offsets, SIGNATURE)[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
        for row in range(ROWS):
            keys = mix(keys + bands[:, :, row])
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(sizes), pa.array((sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)),
            pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS),
                                     pa.array(np.ascontiguousarray(keys).view(np.int64).ravel())),
        ], ["id", "n_shingles", "set_hash", "bands"])


def _all_sets(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """``shingle_sets`` of many texts, hashed a run at a time."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    runs = [shingle_sets(run.column("text").to_pylist(), SHINGLE_WORDS) for run in text_runs([batch], "text", RUN_BYTES)]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in runs])
    return np.concatenate([hashes for hashes, _ in runs]), np.append(0, np.cumsum(sizes))


def _unite(percent: int):
    """Documents of one group that are alike, as links from each to the first of its kind."""

    def unite(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, offsets = _all_sets(rows["text"])
        _, hashes = np.unique(hashes, return_inverse=True)
        sizes, kind = np.diff(offsets), np.arange(len(rows))
        inside, waiting = np.zeros(hashes.max(initial=0) + 1, np.int64), np.ones(len(rows), bool)
        while True:
            # The largest kind can wait: its links with others show when those are compared.
            counts = np.bincount(kind)
            rest = np.flatnonzero(waiting & (kind != counts.argmax()))
            if not len(rest):
                break
            one = rest[0]
            waiting[one] = False
            own = hashes[offsets[one]:offsets[one + 1]]
            inside[own] = 1
            sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(inside[hashes])])
            inside[own] = 0
            shared = sums[offsets[1:]] - sums[offsets[:-1]]
            alike = np.unique(kind[100 * shared >= percent * (sizes + sizes[one] - shared)])
            kind[np.isin(kind, alike)] = alike[0]
        ids = rows["id"].to_numpy()
        first = pd.Series(ids).groupby(kind).transform("min").to_numpy()
        return pd.DataFrame({"a": ids, "b": first})[ids != first]

    return unite


def _links(groups: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links between alike documents within each group (``bucket, part, id``)."""
    # The same plan whatever the number of groups: the groups of a large corpus can't be broadcast.
    texts = docs.select("id", "text").hint("merge")
    return groups.join(texts, "id").groupBy("bucket", "part").applyInPandas(_unite(percent), "a long, b long")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                percent: int = 80) -> DataFrame:
    """Components of documents whose sets of five-word shingles are alike.

    Two documents are linked if ``100 * shared >= percent * united``, counted
    on their whole sets.  A document of fewer than five words has its whole
    word sequence as its set; one without words, or with a null text, has an
    empty set and is linked with nothing.  Case (A-Z) and white space don't
    count.

    Returns ``id, n_shingles, component_id, kept``, one row per row of
    ``docs``; ``component_id`` is the smallest id that links reach, and that
    document is ``kept``.  Ids are integers; rows of one id count as one
    document, and those with a null id are each alone and kept.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = stored(docs.mapInArrow(
        _sketch, "id long, n_shingles long, set_hash long, bands array<long>"), "document_sketches")
    # Documents of equal sets go on as one, so that groups of copies cost nothing more.
    filled = sketches.where("n_shingles > 0 and id is not null")
    sets = stored(filled.groupBy("set_hash", "n_shingles").agg(
        F.min(F.struct("id", "bands")).alias("first")).select(
        "set_hash", "n_shingles", F.col("first.id").alias("id"), F.col("first.bands").alias("bands")), "document_sets")
    members = sets.select(F.explode("bands").alias("bucket"), "id", "n_shingles")
    sized = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("shingles"),
        F.min("id").alias("first"), F.max("id").alias("last"), F.sum(F.xxhash64("id") % 2**30).alias("who"))
    # Near copies meet in many bands; a group with the same members is compared once.
    buckets = stored(sized.where("members > 1").groupBy("members", "shingles", "first", "last", "who").agg(
        F.min("bucket").alias("bucket")).select(
        "bucket", F.ceil(F.col("shingles") / GROUP_SHINGLES).cast("int").alias("parts")), "document_buckets")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    groups = stored(members.join(buckets, "bucket").select("bucket", "parts", part.alias("part"), "id"), "document_groups")
    links = stored(_links(groups, docs, percent), "document_links")
    if groups.where("parts > 1").limit(1).count():
        links = stored(links.unionByName(_links(_split_groups(groups, links), docs, percent)), "document_links")
    # Equal sets are linked too: every document with the first of its set.
    found = components(links)
    firsts = sets.select("set_hash", "n_shingles", F.col("id").alias("first"))
    roots = stored(firsts.join(found, F.col("first") == F.col("id"), "left").select(
        "set_hash", "n_shingles", F.coalesce("component", "first").alias("component")), "set_components")
    joined = filled.select("id", "n_shingles", "set_hash").join(roots, ["set_hash", "n_shingles"])
    alone = sketches.where("n_shingles = 0 or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    rows = joined.select("id", "n_shingles", F.col("component").alias("component_id")).unionByName(alone)
    return rows.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def _split_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of parts of the groups too large for one task, where they may still hold a new link.

    Once the parts are united, most groups of near copies are one component.
    Only where several remain do the parts meet each other, two by two.
    """
    roots = components(links)
    large = groups.where("parts > 1").join(roots, "id", "left").select(
        "bucket", "parts", "part", "id", F.coalesce("component", "id").alias("component"))
    several = large.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("bucket")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    return large.join(several, "bucket").select("bucket", "parts", "part", "id", other).where("part <> other").select(
        "bucket", (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).alias("part"), "id")


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component of near copies, all columns kept."""
    dropped = stored(near_copies(docs, id_column, text_column, percent).where("not kept").select("id").distinct(), "near_copies")
    return docs.join(dropped, docs[id_column] == dropped["id"], "left_anti")
