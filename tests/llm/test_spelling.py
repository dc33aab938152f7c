import random

import pytest

from roadwatch.llm import spelling
from tests.llm.rows import empty_documents


def _near(a, b):
    """Plain test for one inserted, deleted or replaced code point."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def _expected(counts):
    near = {w: [v for v in counts if _near(v, w)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= 10 * counts[w]}
    rows = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return rows


@pytest.mark.parametrize("subtrie", [3, 100_000])
def test_variants_match_a_comparison_of_all_pairs(spark, monkeypatch, subtrie):
    monkeypatch.setattr(spelling, "SUBTRIE", subtrie)
    monkeypatch.setattr(spelling, "STATES", 50)
    monkeypatch.setattr(spelling, "PAIRS", 20)
    draw = random.Random(4)
    counts = {"abcdefg": 2, "abcdefgh": 20, "abcdefghi": 200, "abcdefghij": 2000, "abcdefgx": 20, "é" * 9: 3, "é" * 10: 30,
              "aaaaaaab": 2, "baaaaaaa": 2, "aaaaaaaa": 2, "x" * 3000: 2, "x" * 3001: 2, "\U0001f600abcdef": 2, "\U0001f601abcdef": 2}
    for _ in range(250):
        counts["".join(draw.choices("abc", k=draw.choice((7, 8))))] = draw.choice((2, 3, 40))
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("once only",), ("short",), ("short",)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string").repartition(3))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == _expected(counts)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Élégance! ABCDEFGÀ1abcdefgh short", 0), (None, "ABCDEFGH", 0), (3, None, 0), (4, "", 0)],
                                 "doc_id long, text string, word int")
    found = spelling.word_runs(docs).collect()
    assert sorted(tuple(r) for r in found if r[0]) == [(1, "abcdefgh"), (1, "abcdefgÀ"), (1, "Élégance")]
    assert [r["word"] for r in found if r[0] is None] == ["abcdefgh"]
    assert spelling.spelling_variants(spelling.word_runs(empty_documents(spark))).count() == 0
