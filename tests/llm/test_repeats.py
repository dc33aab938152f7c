import hashlib
import random
from collections import Counter

import pytest

from roadwatch.llm import repeated_sentences, repeated_spans
from tests.llm.rows import SCHEMA, empty_documents, odd_documents, odd_texts


def _without_repeats(texts, length):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[k:k + length] for d in data.values() for k in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = [False] * (len(d) + 1)
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out[i] = (len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("members", [repeated_spans.BUCKET_MEMBERS, 1])
def test_repeated_strings_match_a_count_of_all(spark, monkeypatch, members):
    monkeypatch.setattr(repeated_spans, "BUCKET_MEMBERS", members)
    texts = {i: t[:4000] if t else t for i, t in odd_texts().items()}
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in texts.items()], SCHEMA)
    found = repeated_spans.remove_repeats(docs, length=50).collect()
    assert {r["row"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == \
        _without_repeats(texts, 50)


def test_sentences_join_to_the_text():
    for text in [*odd_texts().values(), "A b. C?\n\nD e!f  g.", "...", ". . ."]:
        assert "".join(repeated_sentences.sentences(text or "")) == (text or "")


def test_later_copies_of_a_passage_go(spark):
    passage = "This is the first sentence of a shared passage. And here its second one goes on for a while."
    rows = [(1, f"Own words of one. {passage} The end.", None, None, 0), (2, f"{passage} Other words.", None, None, 0),
            (3, "Yes. No.", None, None, 0), (4, "Yes. No.", None, None, 0), (5, None, None, None, 0), (None, passage, None, None, 0)]
    found = repeated_sentences.drop_repeated_sentences(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["row"]["doc_id"]: (r["kept_text"], r["n_removed"]) for r in found} == {
        1: (rows[0][1], 0), 2: ("Other words.", 2), 3: ("Yes. No.", 0), 4: ("Yes. No.", 0), 5: (None, 0), None: (passage, 0)}


def test_passages_of_short_sentences_and_of_scripts_without_spaces_go(spark):
    # Made-up lines.
    passages = ["Stop!\nWait!\nListen now!\nRun!\nHide!\nGo home!\nSleep!\nWake!\nEat it!\nDone!\n",
                "One two three four five six seven eight nine ten eleven. Yes. No. ",
                "今日は朝から雨が降っています。午後には晴れるでしょう。明日は友達と山へ行きます。",
                "วันนี้ฝนตกตั้งแต่เช้า ตอนบ่ายอากาศจะดีขึ้น พรุ่งนี้เราจะไปเที่ยวภูเขา "]
    for passage in passages:
        rows = [(1, f"Own. {passage}", None, None, 0), (2, f"Other.\n{passage}Last.", None, None, 0), (3, "Yes. No. Done!", None, None, 0)]
        found = repeated_sentences.drop_repeated_sentences(spark.createDataFrame(rows, SCHEMA)).collect()
        assert {r["row"]["doc_id"]: r["kept_text"] for r in found} == {1: rows[0][1], 2: "Other.\nLast.", 3: rows[2][1]}


def test_removed_sentences_are_those_of_all_repeated_passages(spark):
    draw = random.Random(4)
    texts = [[f"{'abc'[draw.randrange(3)] * draw.choice([1, 1, 2])}{' x' * draw.choice([0, 0, 1, 4])}." for _ in range(draw.randrange(30))]
             for _ in range(40)]
    seen, gone = set(), {}
    for i, text in enumerate(texts):
        gone[i] = set()
        for a in range(len(text)):
            for b in range(a + 2, len(text) + 1):
                passage = " ".join(text[a:b])
                if len(passage.split()) >= 12:
                    if passage in seen:
                        gone[i].update(range(a, b))
                    seen.add(passage)
    docs = spark.createDataFrame([(i, " ".join(t), None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    found = repeated_sentences.drop_repeated_sentences(docs).collect()
    assert any(gone.values())
    assert {r["row"]["doc_id"]: r["kept_text"].split() for r in found} == {
        i: " ".join(s for k, s in enumerate(t) if k not in gone[i]).split() for i, t in enumerate(texts)}


def test_odd_and_empty_tables(spark):
    assert repeated_sentences.drop_repeated_sentences(odd_documents(spark)).count() == len(odd_texts())
    for job in (repeated_sentences.drop_repeated_sentences, repeated_spans.remove_repeats):
        assert job(empty_documents(spark)).count() == 0


@pytest.mark.parametrize("members", [repeated_spans.BUCKET_MEMBERS, 1])
def test_one_copy_of_what_is_repeated_stays(spark, monkeypatch, members):
    monkeypatch.setattr(repeated_spans, "BUCKET_MEMBERS", members)
    draw = random.Random(9)
    passages = ["".join(draw.choices("abcdefgh ", k=150)) for _ in range(4)]
    texts = {i: "".join(draw.choices("klmnop", k=70)).join(["", *draw.sample(passages, 3), ""]) for i in range(12)}
    texts |= {20: passages[0], 21: passages[0][20:] + passages[1], 22: "", 23: None}
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in texts.items()], SCHEMA)
    found = {r["row"]["doc_id"]: r for r in repeated_spans.remove_repeats(docs, length=50, keep_one=True).collect()}
    left = [r["kept_text"] for r in found.values()]
    strings = Counter(t[k:k + 50] for t in texts.values() if t for k in range(len(t) - 49))
    assert all(any(string in text for text in left) for string, copies in strings.items() if copies > 1)
    # Little more is left than each different passage and separator once.
    assert sum(map(len, left)) < 0.4 * sum(len(t or "") for t in texts.values())
