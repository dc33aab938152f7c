"""Encoding text with a SentencePiece vocabulary, and decoding it.

The best segmentation is the path of the greatest total score (Viterbi).  Texts
are cut before each run of spaces, which no piece crosses, and every distinct
stretch is encoded once, together with all others of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.bytehash import SubstringHashes, joined
from roadwatch.llm.pieces import Group, Vocabulary, lattices
from roadwatch.llm.texts import text_runs

# Bytes encoded at once, and ids decoded at once: a few tens of MB of arrays, unless one text is longer.
ENCODE_BYTES, DECODE_IDS = 500_000, 500_000


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` for ``sizes[0]`` numbers, and so on."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _scores(vocabulary: Vocabulary) -> np.ndarray:
    """Scores by id; a character spelt by its bytes costs more than any piece, once."""
    scores = vocabulary.scores.astype(float)
    usable = np.array([bool(p) for p in vocabulary.pieces])
    continuing = (np.arange(256) & 0xC0) == 0x80
    scores[vocabulary.byte_ids] = np.where(continuing, 0, scores[usable].min() - 10)
    return scores


def _best_paths(group: Group, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids on the best path of each word, from the right and padded with -1, and their number."""
    size = len(group.members)
    best = np.full((group.length + 1, size), -np.inf)
    best[0] = 0
    back = np.zeros((group.length + 1, size), np.int32)
    piece = np.zeros((group.length + 1, size), np.int32)
    for end, edges in enumerate(group.edges, 1):
        for start, rows, ids in edges:
            total = best[start, rows] + scores[ids]
            better = total > best[end, rows]
            rows = rows[better]
            best[end, rows], back[end, rows], piece[end, rows] = total[better], start, ids[better]
    at, path = np.full(size, group.length), []
    every = np.arange(size)
    while at.any():
        path.append(np.where(at > 0, piece[at, every], -1))
        at = np.where(at > 0, back[at, every], 0)
    found = np.stack(path, axis=1)
    return found, (found >= 0).sum(axis=1)


def encode_texts(texts: list[str | None], vocabulary: Vocabulary, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, and the offsets between texts."""
    buffer, offsets = joined([f" {t}" if t else "" for t in texts])
    space = buffer == 32
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(buffer))
    kind, distinct = pd.factorize(SubstringHashes(buffer).between(starts, ends))
    first = np.zeros(len(distinct), np.int64)
    first[kind[::-1]] = np.arange(len(kind))[::-1]
    counts, ids, begins, done = np.zeros(len(distinct), np.int64), [], np.zeros(len(distinct), np.int64), 0
    for group in lattices(buffer, starts[first], (ends - starts)[first], vocabulary):
        path, size = _best_paths(group, scores)
        path = path[:, ::-1]
        ids.append(path[path >= 0])
        counts[group.members] = size
        begins[group.members] = done + np.cumsum(size) - size
        done += size.sum()
    flat = np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)
    out = flat[ranges(begins[kind], counts[kind])]
    totals = np.append(0, np.cumsum(counts[kind]))
    return out, totals[np.searchsorted(starts, offsets)]


def _encode(vocabulary: Vocabulary):
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scores(vocabulary)
        for batch in text_runs(batches, "text", ENCODE_BYTES):
            ids, offsets = encode_texts(batch.column("text").to_pylist(), vocabulary, scores)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            lists = pc.if_else(pc.is_valid(batch.column("text")), lists, pa.scalar(None, lists.type))
            yield pa.RecordBatch.from_arrays([batch.column("row"), lists], ["row", "ids"])
    return encode_batches


def encode(docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text") -> DataFrame:
    """``row`` (the input row without its text) and ``ids``, the whole text as piece ids.

    As in SentencePiece, a space is put before the text; an empty text has no
    ids and a null text has null.  What no piece holds is spelt in bytes, so
    that ``decode`` gives back every text exactly.
    """
    others = F.struct(*[docs[c] for c in docs.columns if c != text_column])
    rows = docs.select(others.alias("row"), docs[text_column].alias("text"))
    return rows.mapInArrow(_encode(vocabulary), f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>")


def _decode(vocabulary: Vocabulary):
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = list(vocabulary.pieces)
        for byte, piece in enumerate(vocabulary.byte_ids):
            data[piece] = bytes([byte])
        sizes = np.array([len(d) for d in data])
        starts, pool = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(data), np.uint8)
        # The ids come within the row only, so that they aren't sent twice.
        parts = (pa.RecordBatch.from_arrays([b.column("row"), pc.struct_field(b.column("row"), "ids")], ["row", "ids"]) for b in batches)
        for batch in text_runs(parts, "ids", DECODE_IDS):
            lists = batch.column("ids")
            ids = lists.flatten().to_numpy()
            ends = np.append(0, np.cumsum(sizes[ids]))
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            cuts = ends[np.append(0, np.cumsum(counts))]
            text = pool[ranges(starts[ids], sizes[ids])].tobytes()
            texts = [text[a + 1:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string(), mask=pc.is_null(lists).to_numpy(zero_copy_only=False))],
                ["row", "text"])
    return decode_batches


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``row`` (the whole input row) and ``text``, decoded from the column ``ids``; null ids give a null text."""
    rows = encoded.select(F.struct(*[encoded[c] for c in encoded.columns]).alias("row"))
    return rows.mapInArrow(_decode(vocabulary), f"row {rows.schema['row'].dataType.simpleString()}, text string")
