"""Texts as numbers of their distinct words, so that costly work is done once a word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Words:
    """``distinct`` words; ``codes`` are the texts' words as places in it, cut by ``offsets``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of its words' ``values`` (the last axis is by word)."""
        shape = (*values.shape[:-1], len(self.codes) + 1)
        total = np.zeros(shape, values.dtype)
        np.cumsum(values[..., self.codes], axis=-1, out=total[..., 1:])
        return total[..., self.offsets[1:]] - total[..., self.offsets[:-1]]


    def buffer(self, before: str = "") -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the distinct words, each after ``before``, and the offsets between them."""
        marked = pc.binary_join_element_wise(before, self.distinct, "") if before else self.distinct
        _, offsets, data = marked.buffers()
        places = np.frombuffer(offsets, np.int32)[marked.offset:marked.offset + len(marked) + 1].astype(np.int64)
        return np.frombuffer(data or b"", np.uint8)[:places[-1]], places


def words(texts: pa.Array) -> Words:
    """Split texts at spaces and line feeds; null counts as empty.  Empty words are left out."""
    filled = pc.fill_null(texts.cast(pa.string()), "")
    parts = pc.split_pattern(pc.replace_substring(filled, "\n", " "), " ")
    offsets = parts.offsets.to_numpy().astype(np.int64)
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    empty = pc.index(coded.dictionary, pa.scalar("")).as_py()
    offsets -= offsets[0]
    if empty >= 0:
        full = codes != empty
        offsets = np.append(0, np.cumsum(full))[offsets]
        codes = codes[full]
    return Words(coded.dictionary, codes, offsets)
