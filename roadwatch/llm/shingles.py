"""Word shingles of texts and their SuperMinHash signatures, vectorised over many texts."""

from __future__ import annotations

import numpy as np

from roadwatch.llm.bytehash import SubstringHashes, joined, mix

# Bytes that separate words: space and tab to carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of each text, as sorted 64-bit hashes.

    A-Z are lower-cased.  A text of fewer words has its whole word sequence as
    one shingle; a text without words has none.  Returns all hashes and the
    offsets between texts.
    """
    raw, offsets = joined(texts)
    buffer = _LOWER[raw]
    inside = ~_SPACE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[1:-1][offsets[1:-1] < len(raw)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1][offsets[1:-1] > 0] - 1
    last[edges] = inside[edges]
    words = SubstringHashes(buffer).between(starts, np.flatnonzero(last) + 1)
    bounds = np.searchsorted(starts, offsets)  # of each text's words
    counts = np.diff(bounds)
    text_of = np.repeat(np.arange(len(texts)), np.where(counts > 0, np.maximum(counts - width + 1, 1), 0))
    sizes = np.bincount(text_of, minlength=len(texts))
    begins = np.arange(len(text_of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + bounds[:-1][text_of]
    hashes = np.zeros(len(text_of), np.uint64)
    for k in range(width):
        there = begins + k < bounds[1:][text_of]
        hashes = np.where(there, mix(hashes + words[np.minimum(begins + k, len(words) - 1)] + np.uint64(k)), hashes)
    order = np.lexsort((hashes, text_of))
    hashes, text_of = hashes[order], text_of[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    ends = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.bincount(text_of[fresh], minlength=len(texts)), out=ends[1:])
    return hashes[fresh], ends


def signatures(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signature of each set; ``size`` must be a prime.

    Every element visits all ``size`` positions once, in an order of its own
    (an affine permutation drawn from its hash), and offers its rank in that
    order plus a random fraction; a position keeps the least offer.  So the
    ranks of one element are all different, which lowers the variance of the
    estimate, and a set stops early: once all its positions hold a rank, later
    ranks can't be less.  Two sets agree in a position with a probability of
    their Jaccard similarity.  Empty sets hold the largest value everywhere.
    """
    counts = np.diff(offsets)
    out = np.full((len(counts), size), _EMPTY)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(len(counts)), counts)
    step = (mix(hashes ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(size - 1)).astype(np.int64) + 1
    place = (mix(hashes ^ np.uint64(0x14057B7EF767814F)) % np.uint64(size)).astype(np.int64)
    for rank in range(size):
        fraction = mix(hashes + np.uint64(rank)) >> np.uint64(8)
        np.minimum.at(flat, owner * size + place, (np.uint64(rank) << np.uint64(56)) | fraction)
        place += step
        place[place >= size] -= size
        # A set needs the next rank while one of its positions is still empty.
        open_sets = out.max(axis=1) == _EMPTY
        going = open_sets[owner]
        if not going.any():
            break
        if not going.all():
            hashes, owner, step, place = hashes[going], owner[going], step[going], place[going]
    return out
