import re
import tracemalloc
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from roadwatch.llm import exact_copies, near_copies
from roadwatch.llm.components import components
from roadwatch.llm.shingles import shingle_sets
from tests.llm.rows import SCHEMA, empty_documents, odd_documents, odd_texts


def test_exact_copies_match_grouping_by_text(spark):
    groups = defaultdict(list)
    for i, text in odd_texts().items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    found = exact_copies.find_copies(odd_documents(spark)).collect()
    assert {r["id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected


def test_hashes_in_slices_give_the_same_copies(spark, monkeypatch):
    docs = odd_documents(spark)
    expected = sorted(exact_copies.find_copies(docs).collect())
    monkeypatch.setattr(exact_copies, "SLICE_BITS", 100)
    assert sorted(exact_copies.find_copies(docs).collect()) == expected


def test_one_row_of_each_text_stays_with_its_columns(spark):
    docs = odd_documents(spark)
    kept = exact_copies.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    wanted = {r["id"] for r in exact_copies.find_copies(docs).where("kept").collect()}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(wanted)


def test_only_repeated_hashes_are_flagged(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") < 50, F.col("id") % 5).otherwise(F.col("id")).alias("hash"))
    flagged = exact_copies.flag_repeats(rows)
    assert flagged.where("repeated and hash < 5").count() == 50
    assert flagged.where("repeated and hash >= 5").count() < 100


def _components(texts, percent):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_near_copies_match_all_pairs(spark):
    found = near_copies.near_copies(odd_documents(spark)).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == _components(odd_texts(), 80)


def test_groups_too_large_for_a_task_lose_no_link(spark, monkeypatch):
    words = odd_texts()[10].split(" ")
    # A chain: neighbours are alike, its ends aren't.
    texts = {i: " ".join([f"x{k}" if k < 5 * i else w for k, w in enumerate(words)]) for i in range(30)}
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in texts.items()], SCHEMA)
    monkeypatch.setattr(near_copies, "GROUP_SHINGLES", 900)
    found = near_copies.near_copies(docs, percent=90).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == _components(texts, 90)


def test_one_of_each_class_stays(spark):
    docs = odd_documents(spark)
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, c in _components(odd_texts(), 80).items() if c[2]}


def test_components_of_a_long_path(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = components(links.unionByName(spark.createDataFrame([(500, 400), (7, 7)], "a long, b long"))).collect()
    assert {r["id"]: r["component"] for r in found} == {**dict.fromkeys(range(200), 0), 400: 400, 500: 400}


def test_empty_tables_have_no_copies(spark):
    docs = empty_documents(spark)
    for result in (exact_copies.find_copies(docs), exact_copies.drop_copies(docs), near_copies.near_copies(docs),
                   near_copies.drop_near_copies(docs)):
        assert result.count() == 0


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b", None, None, 0), (None, "a b", None, None, 0), (1, "c d", None, None, 0), (1, "c d", None, None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert exact_copies.find_copies(docs).where("kept and group_size = 2").count() == 4
    assert exact_copies.drop_copies(docs).count() == 2
    assert near_copies.near_copies(docs).where("kept").count() == 4


def test_hashing_many_texts_needs_little_memory():
    texts = [" ".join(f"w{(i * 600 + k) * 7919 % 10**7}" for k in range(600)) for i in range(1500)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    whole = shingle_sets(texts[:200], near_copies.SHINGLE_WORDS)
    tracemalloc.start()
    try:
        sketches = list(near_copies._sketch([batch]))
        sets = near_copies._all_sets(batch.column("text").to_pandas())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(s.num_rows for s in sketches) == len(sets[1]) - 1 == len(texts)
    assert (sets[1][:201] == whole[1]).all() and (sets[0][:whole[1][-1]] == whole[0]).all()
    assert peak < 100_000_000
