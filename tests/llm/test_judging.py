import os

import numpy as np
import pytest

from roadwatch.llm import language, packing, pieces, top_k, url_filter
from tests.llm.rows import SCHEMA, empty_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def url_model(spark):
    # Made-up URLs.
    rows = [(f"http://{h}{i}.test/{i}", b) for h, b in (("casino", 1), ("library", 0)) for i in range(12)]
    return url_filter.train(spark.createDataFrame([*rows, (None, 1)], "url string, blocked int"))


def test_longest_rule_wins_and_the_model_judges_the_rest(spark, url_model):
    rules = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "example.net", "/en/")]
    urls = ["http://A.Example.NET/en/1?x#y", "https://example.net/de", "http://notnet/en/", "http://x.net", "http://casino77.test/5",
            "http://library.test/9", None, "no scheme", "://h?q/p", "http://x/" + "a" * 100_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r["id"]: r for r in url_filter.judge(pages, rules, url_model).collect()}
    assert [found[i]["host"] for i in range(9)] == [
        "a.example.net", "example.net", "notnet", "x.net", "casino77.test", "library.test", "", "", "h"]
    assert [found[i]["path"] for i in range(9)] == ["/en/1", "/de", "/en/", "", "/5", "/9", "", "", ""]
    assert [found[i]["rule"] for i in range(4)] == ["example.net/en/", "net/", None, None]
    assert [found[i]["verdict"] for i in (0, 1, 4, 5)] == ["allow", "block", "block", "allow"]
    assert len(found) == len(urls)


def test_url_plan_runs_no_python(spark, url_model):
    pages = spark.createDataFrame([(1, "http://a/")], "page_id int, url string")
    plan = url_filter.judge(pages, [], url_model)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_share_of_texts_to_fit_on_at_any_number():
    for total in (10, 1000, 4000, 10**6, 10**10, 10**13):
        share = (language._highest_hash(1000, total) + 2**63 + 1) / 2**64
        assert share == pytest.approx(min(1, 1000 / total))


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabulary files")
def test_language_of_held_out_texts(spark):
    vocabulary = pieces.read_vocabulary(f"{FOLDER}/piece_bpe_32k.model")
    en = "the quick brown fox jumps over the lazy dog and then it goes home with some other friends of the house".split()
    de = "der schnelle braune fuchs springt über den faulen hund und dann geht er mit anderen freunden nach hause".split()
    draw = np.random.default_rng(3)
    rows = [(i, " ".join(draw.choice(w, 12)), lang, None, 0) for i in range(40) for lang, w in (("en", en), ("de", de))]
    docs = spark.createDataFrame([*rows, (1, None, "en", None, 0), (2, "text", None, None, 0)], SCHEMA)
    model = language.train(docs.where("doc_id < 30 or doc_id is null"), vocabulary)
    assert model.languages == ["de", "en"]
    found = language.identify(docs.where("doc_id >= 30"), model).collect()
    assert all(r["lang_pred"] == r["row"]["lang"] and 0 <= r["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(1, t, None, None, 0) for t in (None, "", "123 !?", "x" * 5000)], SCHEMA)
    assert [r["lang_pred"] == "und" for r in language.identify(odd, model).collect()] == [True, True, True, False]
    none = language.train(empty_documents(spark), vocabulary)
    assert {r["lang_pred"] for r in language.identify(odd, none).collect()} == {"und"}


def test_sequences_hold_every_token_once(spark):
    sizes = [(i, n) for i, n in enumerate([0, None, 1, 511, 512, 513, 9000, 4096, *np.random.default_rng(2).integers(1, 3000, 500).tolist()])]
    tokens = {i: np.arange(n, dtype="<i4") * 1000 + i for i, n in sizes if n is not None}
    docs = [(i, None if n is None else tokens[i].tobytes()) for i, n in sizes]
    found = packing.pack_documents(spark.createDataFrame(docs, "id long, tokens binary").coalesce(1)).collect()
    places = sorted((p["id"], p["start"], p["tokens"]) for r in found for p in r["parts"])
    reached = {}
    for i, start, size in places:
        assert start == reached.get(i, 0)
        reached[i] = start + size
    assert reached == {i: n for i, n in sizes if n}
    for r in found:
        assert r["tokens"] == sum(p["tokens"] for p in r["parts"]) <= r["length"]
        assert r["length"] == min(c for c in packing.COSTS if c >= r["tokens"])
        assert r["ids"] == [t for p in r["parts"] for t in tokens[p["id"]][p["start"]:p["start"] + p["tokens"]].tolist()]
    assert sum(r["tokens"] for r in found) > 0.97 * sum(r["length"] for r in found)


@pytest.mark.parametrize("block", [7, 1024])
def test_top_k_matches_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "BLOCK", block)
    monkeypatch.setattr(top_k, "QUERIES", 20)
    draw = np.random.default_rng(5)
    vectors = {i: draw.integers(-3, 4, 6).astype(float).tolist() for i in range(300)}
    vectors.update({i: [1.0, 2.0] for i in range(300, 340)})
    table = spark.createDataFrame([*vectors.items(), (None, [1.0]), (999, None)], "id long, vector array<double>")
    padded = {i: np.array(v + [0.0] * (6 - len(v))) for i, v in vectors.items()}
    expected = set()
    for q in range(0, 340, 10):
        best = sorted((-float(padded[q] @ v), i) for i, v in padded.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in top_k.top_k(table, table.where("id % 10 = 0"), 5).collect()} == expected
    assert top_k.top_k(table.limit(0), table, 5).count() == 0
