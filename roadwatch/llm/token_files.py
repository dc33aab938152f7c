"""Token files: documents' ids in order, in a canonical Huffman code of the corpus.

A file set is a folder with two tables.  ``code`` holds the length in bits of
each id's code word; code words follow from the lengths (canonical code).
``documents`` holds, per document, the bits of its ids and the bit offsets of
every ``STRIDE``-th id, from which a reader can start on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.texts import text_runs

MOST_BITS = 20
STRIDE = 256


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """Lengths of the best prefix code with code words of at most ``most`` bits (package-merge).

    Ids that don't occur get 0.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 2**most:
        raise ValueError(f"{len(used)} ids don't fit code words of {most} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    level, single = leaves, []
    for _ in range(most):
        # Each level merges the ids with the pairs of the level before.
        own = np.zeros(len(level), bool)
        single.append(own)
        if level is leaves:
            own[:] = True
        else:
            own[:] = from_leaf
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        merged = np.argsort(both, kind="stable")
        level, from_leaf = both[merged], merged < len(leaves)
    take = 2 * len(leaves) - 2
    for own in reversed(single):
        ids = int(own[:take].sum())
        lengths[order[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


def code_words(lengths: np.ndarray) -> np.ndarray:
    """The canonical code words: by length, then by id, counting upwards."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    words, word, before = np.zeros(len(lengths), np.uint64), 0, 0
    if not len(order):
        return words
    sizes, starts = np.unique(lengths[order], return_index=True)
    for size, ids in zip(sizes.tolist(), np.split(order, starts[1:]), strict=True):
        word <<= size - before
        words[ids] = np.arange(word, word + len(ids), dtype=np.uint64)
        word, before = word + len(ids), size
    return words


def pack(ids: np.ndarray, lengths: np.ndarray, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Write the code words of ``ids`` one after another; each of ``starts`` begins on a new byte.

    Returns the bytes, and the bit offset of every id.
    """
    size = lengths[ids]
    ends = np.cumsum(size)
    at = ends - size
    pad = -np.diff(np.append(at[starts], ends[-1:])) % 8
    at = at + np.repeat(np.cumsum(pad) - pad, np.diff(np.append(starts, len(ids))))
    total = int(at[-1] + size[-1]) if len(ids) else 0
    # A code word lies in one or two 32-bit words; their sums are exact in a double.
    value = words[ids] << (np.uint64(64) - (at % 32).astype(np.uint64) - size.astype(np.uint64))
    place = at // 32
    out = np.bincount(place, (value >> np.uint64(32)).astype(float), total // 32 + 2)
    out += np.bincount(place + 1, (value & np.uint64(2**32 - 1)).astype(float), total // 32 + 2)
    return out.astype(">u4").view(np.uint8)[: -(-total // 8)], at


def decode_table(lengths: np.ndarray) -> np.ndarray:
    """For every sequence of bits: the id whose code word begins it, times 32, plus its length."""
    width = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    filled = np.repeat(order * 32 + lengths[order], 1 << (width - lengths[order]))
    return np.append(filled, np.zeros((1 << width) - len(filled), np.int64))


def unpack(data: np.ndarray, at: np.ndarray, counts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Read ``counts`` ids from each of the bit offsets ``at``; all places advance together."""
    width = np.uint32(32 - (len(table).bit_length() - 1))
    padded = np.append(data, np.zeros(4, np.uint8)).astype(np.uint32)
    window = (padded[:-3] << 24) | (padded[1:-2] << 16) | (padded[2:-1] << 8) | padded[3:]
    out, begins = np.zeros(counts.sum(), np.uint32), np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    at, begins, left = at[order], begins[order], -counts[order]
    for step in range(int(counts.max(initial=0))):
        going = int(np.searchsorted(left, -step))
        at, begins = at[:going], begins[:going]
        entry = table[(window[at >> 3] << (at & 7).astype(np.uint32)) >> width]
        out[begins + step] = entry >> 5
        at = at + (entry & 31)
    return out


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and the offsets between values."""
    _, offsets, data = column.buffers()
    places = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[places[0]:places[-1]], places - places[0]


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        counts = np.bincount(_flat(batch.column(0))[0].view("<u4"), minlength=len(total))
        counts[: len(total)] += total
        total = counts
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["token", "n"])


def _compress(lengths: np.ndarray):
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = code_words(lengths)
        for batch in text_runs(batches, "tokens"):
            data, offsets = _flat(batch.column("tokens"))
            ids, offsets = data.view("<u4"), offsets // 4
            counts = np.diff(offsets)
            bits, at = pack(ids, lengths, words, offsets[:-1])
            cuts = np.append(at[offsets[:-1]] // 8, len(bits))
            strides = -(-counts // STRIDE)
            ends = np.append(0, np.cumsum(strides))
            document = np.repeat(np.arange(len(counts)), strides)
            marks = offsets[document] + (np.arange(ends[-1]) - ends[document]) * STRIDE
            payload = pa.Array.from_buffers(pa.binary(), len(batch), [
                None, pa.py_buffer(cuts.astype(np.int32).tobytes()), pa.py_buffer(bits.tobytes())])
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(counts), _lists((at[marks] - cuts[document] * 8).astype(np.int32), ends), payload,
            ], ["id", "n_tokens", "checkpoints", "bits"])
    return compress


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the part that a row is written to, and the number of ids before it in that part."""
    before, part = 0, TaskContext.get().partitionId()
    for batch in batches:
        ends = before + np.cumsum(batch.column("n_tokens").to_numpy())
        starts = np.append(before, ends)[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), part, np.int32)), pa.array(starts), *batch.columns],
                                         ["part", "start", *batch.schema.names])
        before = int(ends[-1]) if len(ends) else before


def _in_order(tokens: DataFrame, lengths: np.ndarray) -> DataFrame:
    """Rows of the ``documents`` table, compressed first, so that ordering moves a fraction of the bytes."""
    row = f"id {tokens.schema['id'].dataType.simpleString()}, n_tokens long, checkpoints array<int>, bits binary"
    ordered = tokens.mapInArrow(_compress(lengths), row).repartitionByRange("id").sortWithinPartitions("id")
    return ordered.mapInArrow(_place, f"part int, start long, {row}")


def write_token_files(tokens: DataFrame, folder: str) -> None:
    """Write ``id, tokens`` (unsigned 32-bit ids, at least one a row) in ascending order of ``id``.

    Code lengths come from the counts of all ids.  Only these, one number for
    each id of the vocabulary, pass through the driver.
    """
    spark = tokens.sparkSession
    counts = tokens.select("tokens").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 0, np.int64)
    totals[counts["token"]] = counts["n"]
    lengths = code_lengths(totals)
    code = pd.DataFrame({"token": np.arange(len(lengths)), "bits": lengths})
    spark.createDataFrame(code, "token long, bits long").coalesce(1).write.parquet(f"{folder}/code")
    _in_order(tokens, lengths).write.option("compression", "uncompressed").parquet(f"{folder}/documents")


def _expand(lengths: np.ndarray):
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decode_table(lengths)
        for batch in batches:
            data, cuts = _flat(batch.column("bits"))
            counts = batch.column("n_tokens").to_numpy()
            strides = -(-counts // STRIDE)
            document = np.repeat(np.arange(len(counts)), strides)
            nth = np.arange(len(document)) - np.repeat(np.cumsum(strides) - strides, strides)
            at = batch.column("checkpoints").flatten().to_numpy() + cuts[document] * 8
            ids = unpack(data, at, np.minimum(counts[document] - nth * STRIDE, STRIDE), table)
            ends = np.append(0, np.cumsum(counts)) * 4
            tokens = pa.Array.from_buffers(pa.binary(), len(batch), [
                None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("start"), pa.array(counts), tokens],
                                             ["id", "start", "n_tokens", "tokens"])
    return expand


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``id, start, n_tokens, tokens``: each document's ids, and the number of ids before it."""
    code = spark.read.parquet(f"{folder}/code").toPandas()
    lengths = np.zeros(len(code), np.int64)
    lengths[code["token"]] = code["bits"]
    rows = spark.read.parquet(f"{folder}/documents")
    # One row for each part that was written, so small whatever the corpus.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.join(F.broadcast(parts.select("part", before.alias("before"))), "part").select(
        "id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "checkpoints", "bits")
    kind = rows.schema["id"].dataType.simpleString()
    return placed.mapInArrow(_expand(lengths), f"id {kind}, start long, n_tokens long, tokens binary")
