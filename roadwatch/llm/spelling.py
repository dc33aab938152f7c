"""Spelling variants: words that differ by one code point from a far more frequent word.

A word is a vector of counts: how many of its letters fall into each of a few
groups.  One edit changes these counts by one letter more, one less, or one of
each.  The words are arranged in a trie with a level for every group; a
depth-first search follows the counts of a word and may once take a branch with
one letter more and once a branch with one less.  The words in the leaves that
it reaches are then compared with the word itself.

The trie is cut into subtries by its first levels, as deep as needed to keep
each small.  Every word is searched in the few subtries that it can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.storage import stored

GROUPS = 11
# The subtries are cut deeper until each holds at most so many words.
SUBTRIE = 100_000
# Searches and comparisons done at once.
STATES, PAIRS = 500_000, 1_000_000
# One number for each group: a beginning of the trie is known by the sum of its counts times these.
_WEIGHTS = np.random.default_rng(7).integers(1, 2**63, GROUPS, dtype=np.uint64) | np.uint64(1)
# The shortest word whose first or last letters stay the same under any one edit.
SHORTEST = 7
_END = SHORTEST // 2


def word_runs(docs: DataFrame, shortest: int = SHORTEST, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, word`` for every run of letters A-Z, a-z and U+00C0 to U+00FF of whole texts.

    Only A-Z are lower-cased; runs below ``shortest`` letters and null texts give no row.
    """
    runs = F.regexp_extract_all(docs[text_column], F.lit(f"([A-Za-zÀ-ÿ]{{{shortest},}})"), F.lit(1))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = docs.select(docs[id_column].alias("id"), F.explode(runs).alias("word"))
    return found.select("id", F.translate("word", letters, letters.lower()).alias("word"))


def _codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in one array, and the offsets between words."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    text = "".join(words.to_pylist())
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32), np.append(0, np.cumsum(lengths))


def _counts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many letters of each word fall into each group."""
    word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    found = np.bincount(word * GROUPS + codes % GROUPS, minlength=(len(offsets) - 1) * GROUPS)
    return found.reshape(-1, GROUPS)


def _steps(depth: int) -> list[np.ndarray]:
    """The changes of the first ``depth`` counts that one edit can make."""
    one = np.eye(depth, dtype=np.int64)
    single = [sign * row for row in one for sign in (1, -1)]
    return [np.zeros(depth, np.int64), *single, *[a - b for i, a in enumerate(one) for j, b in enumerate(one) if i != j]]


def _keys(counts: np.ndarray) -> np.ndarray:
    return (counts.astype(np.uint64) * _WEIGHTS[:counts.shape[1]]).sum(axis=1, dtype=np.uint64).view(np.int64)


def _subtrie_sizes(depth: int):
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _counts(*_codes(batch.column("word")))
            keys, words = np.unique(_keys(counts[:, :depth]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(words)], ["key", "words"])
    return sizes


def _depth(words: DataFrame) -> int:
    """The least number of levels by which no subtrie is too large (all of them if one always is)."""
    for depth in range(1, GROUPS):
        sizes = words.select("word").mapInArrow(_subtrie_sizes(depth), "key long, words long")
        if sizes.groupBy("key").agg(F.sum("words").alias("words")).where(F.col("words") > SUBTRIE).isEmpty():
            return depth
    return GROUPS


def _reached(depth: int):
    """Rows for every subtrie that a word can reach, with what it has ``spent`` to get there:
    1 for a letter more, 2 for one less, and 0 in the subtrie that holds it."""
    steps = _steps(depth)

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _counts(*_codes(batch.column("word")))[:, :depth]
            for step in steps:
                there = counts + step
                rows = np.flatnonzero((there >= 0).all(axis=1))
                part, spent = batch.take(pa.array(rows)), (step > 0).any() + 2 * (step < 0).any()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_keys(there[rows])), pa.array(np.full(len(rows), spent, np.int8)), part.column("word"), part.column("n")],
                    ["key", "spent", "word", "n"])
    return reach


class Trie:
    """Words by the counts of their letter groups, one level for each column of ``counts``."""

    def __init__(self, counts: np.ndarray, largest: int):
        self.order = np.lexsort((*counts.T[::-1], np.zeros(len(counts))))
        self._width, self._levels = largest + 2, []
        node, first = np.zeros(len(counts), np.int64), np.arange(len(counts)) == 0
        for column in counts.T:
            edge = node * self._width + column[self.order]
            first = np.append(True, edge[1:] != edge[:-1])
            self._levels.append(edge[first])
            node = np.cumsum(first) - 1
        self.leaves = np.append(np.flatnonzero(first), len(counts))

    def search(self, counts: np.ndarray, spent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Leaves within one letter more and one less, of which ``spent`` is used up: rows of ``counts`` and leaves."""
        start = np.arange(len(counts))
        stack = [(0, part, np.zeros(len(part), np.int64), spent[part])
                 for part in np.array_split(start, len(start) // (STATES // 10) + 1)]
        while stack:
            level, row, node, spent = stack.pop()
            if level == len(self._levels):
                yield row, node
                continue
            edges, found = self._levels[level], []
            for change, price in ((0, 0), (1, 1), (-1, 2)):
                free = np.flatnonzero(spent & price == 0)
                count = counts[row[free], level] + change
                edge = node[free] * self._width + count
                child = np.minimum(np.searchsorted(edges, edge), len(edges) - 1)
                hit = (edges[child] == edge) & (count >= 0)
                found.append((row[free][hit], child[hit], spent[free][hit] | np.int8(price)))
            row, node, spent = (np.concatenate(x) for x in zip(*found))
            for part in np.array_split(np.arange(len(row)), len(row) // STATES + 1):
                if len(part):
                    stack.append((level + 1, row[part], node[part], spent[part]))


def _one_edit(codes: np.ndarray, offsets: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b`` differ by exactly one inserted, deleted or replaced code point."""
    size_a, size_b = offsets[a + 1] - offsets[a], offsets[b + 1] - offsets[b]
    longest, shared = np.maximum(size_a, size_b), np.minimum(size_a, size_b)
    same = np.zeros((2, len(a)), np.int64)
    for side, (at_a, at_b, step) in enumerate(((offsets[a], offsets[b], 1), (offsets[a + 1] - 1, offsets[b + 1] - 1, -1))):
        open_ = np.flatnonzero(shared > 0)
        k = 0
        while len(open_):
            open_ = open_[codes[at_a[open_] + step * k] == codes[at_b[open_] + step * k]]
            k += 1
            same[side, open_] = k
            open_ = open_[shared[open_] > k]
    return (longest - shared <= 1) & (a != b) & (same.sum(axis=0) >= longest - 1)


def _ends(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last letters of every word, as numbers."""
    places = np.arange(_END)
    scale = 1 << (21 * places)
    return (codes[offsets[:-1, None] + places] * scale).sum(axis=1), (codes[offsets[1:, None] - 1 - places] * scale).sum(axis=1)


def _near_words(table: pa.Table, depth: int) -> pa.Table:
    """For each word that reaches a subtrie: how many near words it has there, and the most frequent.

    The words there have the same first ``depth`` counts, so the search starts below them.
    """
    words, spent = table["word"].combine_chunks(), table["spent"].to_numpy()
    n = table["n"].to_numpy()
    members = np.flatnonzero(spent == 0)
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    if len(members):
        codes, offsets = _codes(words)
        counts = _counts(codes, offsets)[:, depth:].astype(np.int32)
        trie = Trie(counts[members], int(counts.max(initial=0)))
        leaf = members[trie.order]
        by_rank = pc.sort_indices(table.select(["n", "word"]), [("n", "descending"), ("word", "ascending")]).to_numpy()
        rank = np.empty(len(words), np.int64)
        rank[by_rank] = np.arange(len(words))
        head, tail = _ends(codes, offsets)
        for row, node in trie.search(counts, spent):
            sizes = trie.leaves[node + 1] - trie.leaves[node]
            cuts = np.searchsorted(np.cumsum(sizes), np.arange(PAIRS, sizes.sum(), PAIRS))
            for part in np.split(np.arange(len(row)), cuts):
                size = sizes[part]
                a = np.repeat(row[part], size)
                b = leaf[np.repeat(trie.leaves[node[part]] - np.cumsum(size) + size, size) + np.arange(len(a))]
                close = np.flatnonzero((head[a] == head[b]) | (tail[a] == tail[b]))
                a, b = a[close], b[close]
                right = _one_edit(codes, offsets, a, b)
                a, b = a[right], b[right]
                near += np.bincount(a, minlength=len(near))
                np.minimum.at(best, a, rank[b])
    found = np.flatnonzero(near)
    form = by_rank[best[found]] if len(found) else found
    return pa.table({"word": words.take(pa.array(found)), "n_near": near[found],
                     "form_n": n[form], "form": words.take(pa.array(form))})


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word reached by following forms.

    Each round follows every known path from its end, so that paths double;
    only whether a path still grows comes to the driver.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("grew")), "spelling_roots")
        roots = longer.select("word", "root")
        if longer.where("grew").isEmpty():
            return roots


def spelling_variants(words: DataFrame, least: int = 2, ratio: int = 10) -> DataFrame:
    """Group the spellings of ``words`` (a column ``word``, one row for each occurrence).

    Words of 7 code points or more that occur ``least`` times or more are
    near if one inserted, deleted or replaced code point turns one into the other.
    Returns ``word, form, root, n, n_near, form_n``: its form is the near word
    with most occurrences (ties: the first in code-point order) if it has
    ``ratio`` times as many, else null; its root is where following forms ends.
    Nulls and shorter words are left out; no words give no rows.
    """
    counted = words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    counted = stored(counted, "spelling_words")
    depth = _depth(counted)
    reached = counted.mapInArrow(_reached(depth), "key long, spent byte, word string, n long")
    near = reached.groupBy("key").applyInArrow(lambda found: _near_words(found, depth), "word string, n_near long, form_n long, form string")
    best = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("neg"), "form")).alias("best"))
    joined = stored(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.neg") >= ratio * F.col("n"), F.struct(F.col("best.form").alias("form"), (-F.col("best.neg")).alias("n"))).alias("f")),
        "spelling_forms")
    roots = _roots(joined.where("f is not null").select("word", F.col("f.form").alias("form")))
    return joined.join(roots, "word", "left").select(
        "word", F.col("f.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("f.n").alias("form_n"))
