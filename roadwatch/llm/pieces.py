"""Words as paths through a lattice of vocabulary pieces, many words at a time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from roadwatch.llm.bytehash import SubstringHashes

MARK = "▁"  # stands for a space in vocabulary files
_FILTER_BITS = 19


def _openings(buffer: np.ndarray) -> np.ndarray:
    """A number below 2**18 for the three bytes from each offset on (zeros follow the last)."""
    wide = np.append(buffer, np.zeros(2, np.uint8)).astype(np.int32)
    return (wide[:-2] << 10) ^ (wide[1:-1] << 5) ^ wide[2:]


@dataclass
class Vocabulary:
    """Pieces and scores of a SentencePiece vocabulary, by id.

    ``byte_ids`` are the ids of the 256 single-byte pieces, which spell
    characters that no piece holds.
    """

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray

    def __post_init__(self):
        usable = np.flatnonzero([bool(p) for p in self.pieces])
        sizes = np.array([len(self.pieces[i]) for i in usable])
        ends = np.cumsum(sizes)
        hashes = SubstringHashes(np.frombuffer(b"".join(self.pieces[i] for i in usable), np.uint8))
        keys = (hashes.factors(ends)[0] - hashes.factors(ends - sizes)[0]) * hashes.factors(ends - sizes)[1]
        order = np.argsort(keys)
        self._keys, self._ids = keys[order], usable[order]
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self._keys >> np.uint64(64 - _FILTER_BITS)] = True
        self.lengths = np.union1d(sizes, 1)
        self.sizes = np.array([len(p) or 1 for p in self.pieces])
        # Ids of the pieces of one and two bytes, or -1, by the number that the bytes make.
        self.short_ids = {1: np.full(1 << 8, -1), 2: np.full(1 << 16, -1)}
        for i in usable[sizes <= 2].tolist():
            self.short_ids[len(self.pieces[i])][int.from_bytes(self.pieces[i])] = i
        self._opening_lengths = self._lengths_by_opening([self.pieces[i] for i in usable])

    def length_bits(self, sizes: np.ndarray) -> np.ndarray:
        """A bit for each length; should there be over 64, the longest share one."""
        return np.uint64(1) << np.minimum(np.searchsorted(self.lengths, sizes), 63).astype(np.uint64)

    def _lengths_by_opening(self, pieces: list[bytes]) -> np.ndarray:
        """Which lengths the pieces with each opening have; shorter pieces go with any bytes after them."""
        found = np.full(1 << 18, self.length_bits(np.array([1]))[0])
        long = [p for p in pieces if len(p) > 2]
        heads = np.frombuffer(b"".join(p[:3] for p in long), np.uint8)
        np.bitwise_or.at(found, _openings(heads)[::3], self.length_bits(np.array([len(p) for p in long], int)))
        pairs = np.frombuffer(b"".join(p for p in pieces if len(p) == 2), np.uint8).astype(np.int32)
        after = ((pairs[::2] << 10) ^ (pairs[1::2] << 5))[:, None] ^ np.arange(256)
        found[after] |= self.length_bits(np.array([2]))[0]
        return found

    def possible_lengths(self, buffer: np.ndarray) -> np.ndarray:
        """For each offset, the bits of the lengths that a piece from there on can have."""
        return self._opening_lengths[_openings(buffer)]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the plain hashes are pieces, and their ids."""
        maybe = np.flatnonzero(self._filter[keys >> np.uint64(64 - _FILTER_BITS)])
        wanted = keys[maybe]
        place = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        right = self._keys[place] == wanted
        return maybe[right], self._ids[place[right]]


def _likelihoods(scores: np.ndarray) -> np.ndarray:
    """Logarithms of the pieces' probabilities.

    Files of the BPE kind score a piece by minus its rank.  Sums of ranks would
    favour many short pieces, so ranks become shares by Zipf's law.
    """
    if (scores != np.round(scores)).any():
        return scores
    return -np.log(2.7 - scores) - np.log((1 / (2.7 + np.arange(len(scores)))).sum())


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read the pieces of a SentencePiece model file; control pieces can't occur in text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(size)]
    pieces = [b"" if special[i] else model.id_to_piece(i).replace(MARK, " ").encode() for i in range(size)]
    return Vocabulary(pieces, _likelihoods(np.array([model.get_score(i) for i in range(size)])),
                      np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]))


@dataclass
class Group:
    """Words of equal length and the pieces in them.

    ``edges[end - 1]`` lists ``(start, rows, ids)``: the words (as rows of this
    group) that have a piece between two offsets, and which.
    """

    members: np.ndarray
    length: int
    edges: list[list[tuple[int, np.ndarray, np.ndarray]]]


def lattices(buffer: np.ndarray, starts: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary) -> Iterator[Group]:
    """The lattice of every word of ``buffer``, by length; such words advance together.

    The hash of every substring that opens like a piece of its length is looked
    up among the pieces; one or two bytes are looked up as they are.  Characters
    that aren't pieces are spelt by their bytes.  Empty words have no lattice.
    """
    hashes = SubstringHashes(buffer)
    # Characters that aren't pieces: those of one byte by a table, longer ones by their hashes.
    spelt = vocabulary.short_ids[1][buffer] < 0
    heads = np.flatnonzero(buffer >= 0xC0)
    ends = heads + 2 + (buffer[heads] >= 0xE0) + (buffer[heads] >= 0xF0)
    sums, inverse = hashes.factors(heads)
    known = vocabulary.find((hashes.factors(ends)[0] - sums) * inverse)[0]
    for k in range(4):
        inside = heads[known] + k
        spelt[inside[inside < ends[known]]] = False
    possible = vocabulary.possible_lengths(buffer)
    bits = vocabulary.length_bits(vocabulary.lengths)
    order = np.argsort(sizes, kind="stable")
    cuts = np.searchsorted(sizes[order], np.unique(sizes))
    for members in np.split(order, cuts[1:]):
        length = int(sizes[members[0]]) if len(members) else 0
        if not length:
            continue
        # One row for each offset within the words, one column for each word, laid out flat.
        width = len(members)
        at = (np.arange(length + 1)[:, None] + starts[members]).ravel()
        sums, inverse = hashes.factors(at)
        at = at[:-width]
        may = possible[at]
        edges: list[list] = [[] for _ in range(length)]

        def add(cells: np.ndarray, ids: np.ndarray, size: int) -> None:
            offsets = cells // width
            firsts = np.flatnonzero(np.diff(offsets, prepend=-1))
            for start, a, b in zip(offsets[firsts].tolist(), firsts.tolist(), [*firsts[1:].tolist(), len(cells)]):
                edges[start + size - 1].append((start, cells[a:b] - start * width, ids[a:b]))

        for size, bit in zip(vocabulary.lengths[vocabulary.lengths <= length].tolist(), bits):
            cells = np.flatnonzero(may[: (length - size + 1) * width] & bit)
            if size <= 2:
                first = at[cells]
                code = buffer[first] if size == 1 else buffer[first].astype(np.int64) << 8 | buffer[first + 1]
                ids = vocabulary.short_ids[size][code]
                found = np.flatnonzero(ids >= 0)
                ids = ids[found]
            else:
                found, ids = vocabulary.find((sums[cells + size * width] - sums[cells]) * inverse[cells])
            add(cells[found], ids, size)
        cells = np.flatnonzero(spelt[at])
        add(cells, vocabulary.byte_ids[buffer[at[cells]]], 1)
        yield Group(members, length, edges)
