"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.encode import ranges
from roadwatch.llm.texts import text_runs

# Permitted sequence lengths in tokens, and what a sequence of each costs: its
# tokens, some more for attention over long ones, and a fixed part.
COSTS = {length: length * (1 + length / 65_536) + 64 for length in (512, 1024, 2048, 4096)}

# Documents that are packed together, and the bytes of their tokens.
ROUND, ROUND_BYTES = 100_000, 16_000_000


def best_fit(sizes: np.ndarray, costs: Mapping[int, float]) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item, and the capacity of each bin.

    Items go in by size, the largest first, each into the open bin that it
    fills best.  If none has room, a bin is opened of the capacity that costs
    least for each token it can come to hold, given the items still to come.
    In the end every bin shrinks to the least capacity that holds its items.
    No item may be larger than the largest capacity.
    """
    capacities = sorted(costs)
    order = np.argsort(-sizes, kind="stable")
    smaller = np.append(0, np.cumsum(np.bincount(sizes, np.asarray(sizes, float), minlength=capacities[-1] + 1)))
    bins, used, room = np.zeros(len(sizes), np.int64), [], defaultdict(list)
    spaces, to_come = 0, float(sizes.sum())  # bit n of spaces: there is a bin with room for n more tokens
    for item in order.tolist():
        size = int(sizes[item])
        to_come -= size
        fitting = spaces >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            found = room[free].pop()
            if not room[free]:
                spaces ^= 1 << free
        else:
            def cost(capacity: int, size: int = size) -> float:
                return costs[capacity] / (size + min(capacity - size, to_come, smaller[capacity - size + 1]))

            free = min((c for c in capacities if c >= size), key=cost)
            found = len(used)
            used.append(0)
        bins[item] = found
        used[found] += size
        room[free - size].append(found)
        spaces |= 1 << (free - size)
    return bins, np.array(capacities)[np.searchsorted(capacities, np.array(used, np.int64))]


def _rounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined to about ``ROUND`` documents or ``ROUND_BYTES``, so that a task's memory is bounded."""
    held = []
    for rows in batches:
        held.append(rows)
        if sum(map(len, held)) >= ROUND or sum(x.nbytes for x in held) >= ROUND_BYTES:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _slices(tokens: pa.ChunkedArray, row: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The ids of all parts, one after another."""
    ids, offsets, reached = [], [], 0
    for chunk in tokens.chunks:
        ends = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset:chunk.offset + len(chunk) + 1].astype(np.int64) // 4
        ids.append(np.frombuffer(chunk.buffers()[2], "<i4", ends[-1] - ends[0], ends[0] * 4))
        offsets.append(ends[:-1] - ends[0] + reached)
        reached += len(ids[-1])
    return np.concatenate(ids)[ranges(np.concatenate(offsets)[row] + start, size)]


def _pack(costs: Mapping[int, float]):
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most, base = max(costs), TaskContext.get().partitionId() << 32
        for rows in _rounds(text_runs(batches, "tokens", ROUND_BYTES)):
            total = pc.binary_length(rows["tokens"]).to_numpy() // 4
            parts = -(-total // most)
            row = np.repeat(np.arange(len(rows)), parts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * most
            size = np.minimum(total[row] - start, most)
            bins, capacities = best_fit(size, costs)
            order = np.argsort(bins, kind="stable")
            row, start, size = row[order], start[order], size[order]
            cuts = np.searchsorted(bins[order], np.arange(len(capacities) + 1))
            filled = np.append(0, np.cumsum(size))[cuts]
            places = pa.StructArray.from_arrays(
                [rows["id"].combine_chunks().take(pa.array(row)), pa.array(start), pa.array(size)], ["id", "start", "tokens"])
            yield pa.RecordBatch.from_arrays([
                pa.array(base + np.arange(len(capacities))), pa.array(capacities), pa.array(np.diff(filled)),
                pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), places),
                pa.ListArray.from_arrays(pa.array(filled.astype(np.int32)), pa.array(_slices(rows["tokens"], row, start, size)))],
                ["sequence", "length", "tokens", "parts", "ids"])
            base += len(capacities)
    return pack_partition


def pack_documents(docs: DataFrame, costs: Mapping[int, float] = COSTS) -> DataFrame:
    """Pack documents (``id, tokens``: 32-bit integers) into sequences of the permitted lengths.

    A document longer than the longest sequence is cut into full sequences
    and a rest.  Those without tokens, or with null ones, need no place.
    Each partition is packed on its own, a large number of documents at a
    time, so that nothing moves and every task stays small; each time leaves
    a few sequences unfilled.

    Returns ``sequence`` (a number), its ``length``, the number of ``tokens``
    it holds, ``parts``: of which document, from which token, how many, and
    ``ids``: the tokens of all parts in this order.
    """
    rows = docs.select("id", "tokens").where(F.octet_length("tokens") > 0)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_pack(costs), "sequence long, length long, tokens long, "
                                         f"parts array<struct<id:{kind},start:bigint,tokens:bigint>>, ids array<int>")
