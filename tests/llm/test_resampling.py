import hashlib
import math
import re
import zlib

import pytest

from roadwatch.llm import resampling
from tests.llm.rows import empty_documents, odd_documents, odd_texts, prose, SCHEMA


def _buckets(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]


def _expected(docs, target, percent):
    found = {i: _buckets(t) for i, t in docs.items()}
    s, t = [0] * 10_000, [0] * 10_000
    for counts, texts in ((s, found.values()), (t, map(_buckets, target))):
        for text in texts:
            for b in text:
                counts[b] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    rows = {}
    for i, buckets in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        rows[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((-r[2], i) for i, r in rows.items() if r[0] >= 20)
    for rank, (_, i) in enumerate(order[:len(order) * percent // 100], 1):
        rows[i][3] = rank
    return {(i, *r) for i, r in rows.items()}


@pytest.mark.parametrize("percent", [0, 10, 60, 100])
def test_draw_matches_a_full_sort(spark, percent):
    texts = odd_texts() | {i: prose(i, 15 + i % 40) for i in range(100, 400)}
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in texts.items()], SCHEMA).repartition(5)
    target = [prose(i, 50, 60) for i in range(20)] + [None, ""]
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert {tuple(r) for r in found.collect()} == _expected(texts, target, percent)


def test_a_wrong_bracket_is_widened(spark):
    scores = spark.createDataFrame([(k // 3,) for k in range(900)], "score long")
    for wanted in (1, 90, 450, 899, 900):
        low, high, above = resampling._bracket(scores, wanted, 900 * 7)
        assert low <= (900 - wanted) // 3 <= high and above == 900 - 3 * min(300, high + 1)


def test_repeated_and_null_ids_and_empty_tables(spark):
    text = prose(1, 30)
    docs = spark.createDataFrame([(i, text, None, None, 0) for i in [None] * 10 + [5] * 10], SCHEMA)
    found = resampling.resample(docs, docs.limit(0), 50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 11)) and len(found) == 20
    assert resampling.resample(empty_documents(spark), odd_documents(spark)).count() == 0
