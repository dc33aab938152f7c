import numpy as np
import pytest

from roadwatch.llm.bytehash import joined
from roadwatch.llm.pieces import Vocabulary, lattices

PIECES = [b"a", b"b", b" ", b" a", b"ab", b"ba", b"aba", b"abab", " é".encode(), "é".encode(), "漢字".encode(), b"bbbbbbb"]
WORDS = [" abab", " babab", "é", " éa", "漢字", "字漢字", "bbbbbbbb", "c", "", "a\x00b", " 😀ab", "aé"]


@pytest.mark.parametrize("words", [WORDS, [""], []])
def test_lattices_hold_every_piece_of_every_word(words):
    byte_ids = np.arange(256) + len(PIECES)
    vocabulary = Vocabulary(PIECES + [b""] * 256, np.zeros(len(PIECES) + 256), byte_ids)
    buffer, offsets = joined(words)
    found = set()
    for group in lattices(buffer, offsets[:-1], np.diff(offsets), vocabulary):
        for end, edges in enumerate(group.edges, 1):
            for start, rows, ids in edges:
                found |= {(int(group.members[r]), start, end, int(i)) for r, i in zip(rows, ids)}
    want = set()
    for w, word in enumerate(words):
        data, at = word.encode(), 0
        want |= {(w, s, s + len(p), i) for i, p in enumerate(PIECES) for s in range(len(data)) if data.startswith(p, s)}
        for char in word:
            size = len(char.encode())
            if char.encode() not in PIECES:
                want |= {(w, k, k + 1, int(byte_ids[data[k]])) for k in range(at, at + size)}
            at += size
    assert found == want
