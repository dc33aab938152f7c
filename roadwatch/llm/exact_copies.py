"""Exact copies of texts, found with two passes of Bloom filtering.

The first pass gives a filter of the hashes that may occur twice; the second
looks up every row.  Only rows with a possibly repeated hash are shuffled and
grouped; the rest can't have a copy and pass straight through.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.storage import stored

# The filter is a row of blocks; a hash sets PROBES bits within one block.
BLOCK_BITS = 65536
PROBES = 4
BITS_PER_HASH = 16
# 128 MB: what the filter of one slice of the hashes takes in memory at most.
# More hashes make more slices, not a larger or a fuller filter.
SLICE_BITS = 2**30


def normalised(text: Column) -> Column:
    """The text without spaces, tabs and line breaks; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _block(blocks: int) -> Column:
    return F.pmod(F.col("hash"), F.lit(blocks)).cast("int")


def _probe(k: int) -> Column:
    """Place within its block of the ``k``-th bit of a hash."""
    return F.shiftrightunsigned(F.xxhash64("hash"), 16 * k).bitwiseAND(BLOCK_BITS - 1)


def _set_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bits that the rows of one task set once, and those that they set again, by block."""
    once, again = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for rows in batches:
        places = rows["block"].to_numpy(np.int64)[:, None] * BLOCK_BITS + rows.iloc[:, 1:].to_numpy(np.int64)
        bits, counts = np.unique(places, return_counts=True)
        again = np.union1d(again, np.union1d(bits[counts > 1], np.intersect1d(bits, once, assume_unique=True)))
        once = np.union1d(once, bits)
    for block in np.unique(once // BLOCK_BITS):
        part = [b[np.searchsorted(b, block * BLOCK_BITS):np.searchsorted(b, (block + 1) * BLOCK_BITS)] for b in (once, again)]
        yield pd.DataFrame({"block": [block], **{n: [(b % BLOCK_BITS).astype("<u2").tobytes()]
                                                 for n, b in zip(("once", "again"), part, strict=True)}})


def _merge_bits(rows: pd.DataFrame) -> pd.DataFrame:
    """The bits of one block that were set at least twice, as 64-bit words."""
    seen = np.zeros(BLOCK_BITS, np.int64)
    for column in ("once", "again"):
        for bits in rows[column]:
            seen[np.frombuffer(bits, "<u2")] += 1
    words = np.packbits(seen > 1, bitorder="little").view("<i8")
    return pd.DataFrame({"block": [rows["block"].iloc[0]], "words": [words]})


def repeat_filter(hashes: DataFrame, blocks: int) -> DataFrame:
    """Bloom filter of the values of ``hash`` that may occur more than once: ``block, words``."""
    places = hashes.select(_block(blocks).alias("block"), *[_probe(k).alias(f"p{k}") for k in range(PROBES)])
    set_bits = places.mapInPandas(_set_bits, "block int, once binary, again binary")
    return set_bits.groupBy("block").applyInPandas(_merge_bits, "block int, words array<bigint>")


def flag_repeats(rows: DataFrame) -> DataFrame:
    """Add ``repeated``: false if no other row has the same ``hash`` (never wrongly), else mostly true."""
    count = rows.count()
    slices = -(-count * BITS_PER_HASH // SLICE_BITS) or 1
    blocks = -(-count * BITS_PER_HASH // slices // BLOCK_BITS) or 1

    def flagged(part: DataFrame) -> DataFrame:
        # At most SLICE_BITS bits, whatever the number of rows.
        found = F.broadcast(stored(repeat_filter(part, blocks), "repeat_filter").withColumnRenamed("block", "_block"))
        hit = [F.bit_get(F.col("words")[(_probe(k) / 64).cast("int")], (_probe(k) % 64).cast("int")) == 1
               for k in range(PROBES)]
        repeated = F.coalesce(reduce(Column.__and__, hit), F.lit(False)).alias("repeated")
        return part.join(found, _block(blocks) == F.col("_block"), "left").select(part["*"], repeated)

    if slices == 1:
        return flagged(rows)
    slice_of = F.pmod(F.xxhash64("hash", F.lit(1)), F.lit(slices))
    return reduce(DataFrame.unionByName, [flagged(rows.where(slice_of == s)) for s in range(slices)])


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row, the row of the same text that stays.

    Texts are equal when they are identical without white space (space, tab to
    carriage return); null counts as empty.  The longest original text stays,
    then the smallest id; a null id comes last.

    Returns ``id, keep_id, group_size, kept, text_sha256``, one row per input
    row.  Rows that repeat both id and text are all counted, and all kept if
    their id is; ``drop_copies`` keeps one of them.
    """
    prints = stored(docs.select(
        F.col(id_column).alias("id"),
        F.length(F.coalesce(F.col(text_column), F.lit(""))).alias("length"),
        F.unhex(F.sha2(normalised(F.col(text_column)), 256)).alias("digest"),
    ).withColumn("hash", F.xxhash64("digest")), "text_digests")
    flagged = stored(flag_repeats(prints), "flagged_digests")
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    alone = flagged.where(~F.col("repeated")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), sha)
    again = flagged.where("repeated").select("id", "length", "digest")
    # Stored, so that the join is between two tables and hot groups of copies can be split.
    groups = stored(again.groupBy("digest").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct(-F.col("length"), F.col("id").isNull(), "id")).getField("id").alias("keep_id")), "copy_groups")
    copies = again.join(groups, "digest").select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), sha)
    return alone.unionByName(copies)


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns (of types that can be ordered).

    One row of each group of equal texts stays, chosen as in ``find_copies``.
    Rows without a copy don't move between executors.
    """
    text = docs[text_column]
    row = F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)])
    rows = docs.select(row.alias("row"), F.unhex(F.sha2(normalised(text), 256)).alias("digest"),
                       F.length(F.coalesce(text, F.lit(""))).alias("length"), docs[id_column].alias("id"))
    flagged = flag_repeats(rows.withColumn("hash", F.xxhash64("digest")))
    best = F.min(F.struct(-F.col("length"), F.col("id").isNull(), "id", "row")).getField("row").alias("row")
    kept = flagged.where(~F.col("repeated")).select("row").unionByName(
        flagged.where("repeated").groupBy("digest").agg(best).select("row"))
    return kept.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns)])
