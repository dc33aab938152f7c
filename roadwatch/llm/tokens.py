"""Token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.bytehash import SubstringHashes
from roadwatch.llm.encode import ranges
from roadwatch.llm.texts import text_runs
from roadwatch.llm.words import words

# Bytes of text split into words at once, which takes tens of times as much memory.
RUN_BYTES = 2_000_000
# Stands between words that are encoded together; it must be a token of its own.
_BETWEEN = "\x01"
# Words encoded as one line; the library takes longer for each word of longer lines.
LINE_WORDS = 100


class WordEncoder:
    """Encodes words with a tokenizer that drops white space, so that texts are the sum of their words.

    Words are remembered by a hash; beyond ``most`` words it starts anew.
    """

    def __init__(self, tokenizer_json: str, most: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = False
        self._between = self._encode([_BETWEEN])[0][0]
        self._most = most
        self._forget()

    def _forget(self) -> None:
        self._keys, self._starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._counts, self._ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        # A few at a time: the library's results take many times the room of the ids.
        return [np.array(e.ids, np.uint32) for start in range(0, len(texts), 16)
                for e in self._tokenizer.encode_batch_fast(texts[start:start + 16], add_special_tokens=False)]

    def _learn(self, new: list[str], keys: np.ndarray, places: np.ndarray) -> None:
        """Encode words not seen before; their ``keys`` are in order and go before those at ``places``."""
        plain = [w if _BETWEEN not in w else "" for w in new]
        lines = self._encode([f" {_BETWEEN} ".join(plain[i:i + LINE_WORDS]) + f" {_BETWEEN}" for i in range(0, len(plain), LINE_WORDS)])
        ids = np.concatenate([np.zeros(0, np.uint32), *lines])
        ends = np.flatnonzero(ids == self._between)
        counts = np.diff(np.append(-1, ends)) - 1
        ids = ids[ids != self._between]
        starts = np.cumsum(counts) - counts
        for i in (i for i, w in enumerate(new) if _BETWEEN in w):
            own = self._encode([new[i]])[0]
            starts[i], counts[i] = len(ids), len(own)
            ids = np.append(ids, own)
        self._starts = np.insert(self._starts, places, starts + len(self._ids))
        self._counts = np.insert(self._counts, places, counts)
        self._keys, self._ids = np.insert(self._keys, places, keys), np.append(self._ids, ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the offsets between texts."""
        found = words(texts)
        if not len(found.codes):
            return np.zeros(0, np.uint32), np.zeros(len(found.offsets), np.int64)
        buffer, offsets = found.buffer()
        keys = SubstringHashes(buffer).between(offsets[:-1], offsets[1:])
        if len(self._keys) > self._most:
            self._forget()
        # Looked up in order, neighbours are found in memory that was just read.
        order = np.argsort(keys)
        keys = keys[order]
        places = np.searchsorted(self._keys, keys)
        new = np.ones(len(keys), bool)
        inside = places < len(self._keys)
        new[inside] = self._keys[places[inside]] != keys[inside]
        if new.any():
            self._learn(found.distinct.take(pa.array(order[new])).to_pylist(), keys[new], places[new])
            places += np.cumsum(new) - new
        place = np.empty_like(places)
        place[order] = places
        starts, counts = self._starts[place][found.codes], self._counts[place][found.codes]
        return self._ids[ranges(starts, counts)], np.append(0, np.cumsum(counts))[found.offsets]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer_json)


def _tokenise(tokenizer_json: str, end_id: int):
    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        for batch in text_runs(batches, "text", RUN_BYTES):
            ids, offsets = encoder.encode(batch.column("text"))
            offsets = offsets + np.arange(len(offsets))
            ended = np.full(offsets[-1], end_id, "<u4")
            inside = np.ones(len(ended), bool)
            inside[offsets[1:] - 1] = False
            ended[inside] = ids
            data = pa.py_buffer(ended.tobytes())
            tokens = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer((offsets * 4).astype(np.int32).tobytes()), data])
            yield pa.RecordBatch.from_arrays([batch.column("id"), tokens], ["id", "tokens"])
    return tokenise_batches


def tokenise(docs: DataFrame, tokenizer_json: str, end_id: int, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """``id`` and ``tokens``: the ids of each whole text and ``end_id``, as unsigned 32-bit integers.

    A null or empty text has the end id alone.  ``tokenizer_json`` is the
    content of a file of the tokenizers library whose tokens never cross
    white space.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_tokenise(tokenizer_json, end_id), f"id {kind}, tokens binary")
