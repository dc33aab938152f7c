import os

import pytest

import corpus_pipeline
from tests.llm.rows import SCHEMA, odd_documents, prose

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no vocabulary files")


@pytest.mark.parametrize("lang", [None, "en"])
def test_texts_with_a_letter_stay_whether_labelled_or_not(spark, lang):
    texts = ["some words", "été", "日本語", None, "", "123 !?"]
    docs = spark.createDataFrame([(i, t, lang, None, 0) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 2}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_takes_odd_and_no_rows(spark, name, stage):
    docs = odd_documents(spark)
    found = stage(spark, docs, "")
    assert found.count() > 0 and stage(spark, docs.limit(0), "").count() == 0
    assert name == "packing" or found.columns == docs.columns


def test_a_shared_passage_survives_once_and_nothing_else_is_lost(spark, scratch):
    passage, own = prose(1, 80, 5000), [prose(i, 150, 5000) for i in (2, 3, 4, 5)]
    texts = [f"{own[0]} {passage}", f"{passage} {own[1]}", own[2], own[2], own[3], own[3] + " end", passage, None, "123"]
    docs = spark.createDataFrame([(i, t, "en", None, 0) for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
    left = " ".join(r["text"] for r in kept.collect())
    # Each word sequence is there once.
    for text in [passage, *own]:
        words = text.split()
        assert sum(left.count(" ".join(words[k:k + 8])) for k in range(0, len(words), 8)) == -(-len(words) // 8)
    assert sum(r["tokens"] for r in corpus_pipeline.run(spark, scratch).collect()) > 0
