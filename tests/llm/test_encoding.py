import heapq
import os

import numpy as np
import psutil
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadwatch.llm import encode, pieces, token_files, tokens
from roadwatch.llm.texts import text_runs
from roadwatch.llm.words import words
from roadwatch.session import run_dir
from tests.llm.rows import empty_documents, odd_documents, odd_texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabulary files")


def test_pieces_give_back_every_text(spark):
    vocabulary = pieces.read_vocabulary(f"{FOLDER}/piece_bpe_32k.model")
    found = encode.decode(encode.encode(odd_documents(spark), vocabulary), vocabulary).collect()
    assert {r["row"]["row"]["doc_id"]: r["text"] for r in found} == odd_texts()
    assert encode.encode(empty_documents(spark), vocabulary).count() == 0


def test_many_parts_of_one_batch(spark, monkeypatch):
    vocabulary = pieces.read_vocabulary(f"{FOLDER}/piece_bpe_32k.model")
    monkeypatch.setattr(encode, "ENCODE_BYTES", 2_000)
    monkeypatch.setattr(encode, "DECODE_IDS", 500)
    texts = spark.range(20_000, numPartitions=2).select("id", F.concat(F.lit("one of many texts "), F.col("id").cast("string")).alias("text"))
    found = encode.decode(encode.encode(texts, vocabulary), vocabulary)
    assert found.where(F.col("text") == F.concat(F.lit("one of many texts "), F.col("row.row.id").cast("string"))).count() == 20_000


def test_best_path_matches_plain_search():
    vocabulary = pieces.read_vocabulary(f"{FOLDER}/piece_bpe_32k.model")
    scores = encode._scores(vocabulary)
    ids = {p: i for i, p in enumerate(vocabulary.pieces) if p}
    for text in ("hello", "tokenisation", "größer", "and"):
        data = f" {text}".encode()
        best = [0.0] + [-np.inf] * len(data)
        for end in range(1, len(data) + 1):
            best[end] = max((best[k] + scores[ids[data[k:end]]] for k in range(end) if data[k:end] in ids), default=-np.inf)
        found, _ = encode.encode_texts([text], vocabulary, scores)
        assert b"".join(vocabulary.pieces[i] for i in found) == data
        assert scores[found].sum() == pytest.approx(best[-1])


def test_common_words_stay_whole():
    vocabulary = pieces.read_vocabulary(f"{FOLDER}/piece_bpe_32k.model")
    text = "and the quick information however"
    found, _ = encode.encode_texts([text], vocabulary, encode._scores(vocabulary))
    assert [vocabulary.pieces[i].decode() for i in found] == [f" {word}" for word in text.split()]


def test_tokens_match_the_library_and_return_from_files(spark):
    from tokenizers import Tokenizer

    path = f"{FOLDER}/word_bpe_49k.json"
    with open(path, encoding="utf-8") as file:
        found = tokens.tokenise(odd_documents(spark), file.read(), 1)
    folder = run_dir(spark, "test_token_files")
    token_files.write_token_files(found, folder)
    library, start = Tokenizer.from_file(path), 0
    rows = {r["id"]: r for r in token_files.read_token_files(spark, folder).collect()}
    for i, text in sorted(odd_texts().items()):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(rows[i]["tokens"], "<u4").tolist() == expected
        assert (rows[i]["start"], rows[i]["n_tokens"]) == (start, len(expected))
        start += len(expected)


def test_words_learnt_over_many_calls_keep_their_ids(monkeypatch):
    from tokenizers import Tokenizer

    path = f"{FOLDER}/word_bpe_49k.json"
    with open(path, encoding="utf-8") as file:
        encoder = tokens.WordEncoder(file.read(), most=3000)
    library, lines, encode_lines = Tokenizer.from_file(path), [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: lines.extend(texts) or encode_lines(texts))
    rng = np.random.default_rng(1)
    for _ in range(8):
        texts = [" ".join(f"{'abcdefghij'[n % 10]}x{n}," for n in rng.integers(0, 5000, 400)) for _ in range(3)]
        ids, offsets = encoder.encode(pa.array([*texts, None]))
        expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [*expected, []]
    # Long lines cost more for each word.
    assert max(len(line.split()) for line in lines) <= 2 * 100


def test_memory_of_a_batch_goes_back_to_the_system():
    def held():
        return psutil.Process().memory_info().rss / 1e6

    numbers = np.random.default_rng(1).integers(0, 10**9, (2000, 500))
    batch = pa.RecordBatch.from_arrays([pa.array([" ".join(map(str, row)) for row in numbers])], ["text"])
    for run in text_runs(iter([batch]), "text", 4_000_000):
        found = words(run.column("text"))
        working = held()
    assert len(found.codes) and held() < working - 15


def test_token_files_of_an_empty_table(spark):
    folder = run_dir(spark, "test_token_files")
    token_files.write_token_files(empty_documents(spark).select(F.col("doc_id").alias("id"), F.lit(b"").alias("tokens")), folder)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_ids_are_compressed_before_they_are_ordered(spark):
    rows = spark.createDataFrame([(1, b"\0\0\0\0")], "id long, tokens binary")
    plan = token_files._in_order(rows, np.array([1]))._jdf.queryExecution().optimizedPlan().toString()
    ordering = plan.index("RepartitionByExpression")
    assert "compress" in plan[ordering:] and "_place" in plan[:ordering]


def test_code_is_the_best_there_is():
    counts = np.random.default_rng(1).integers(1, 500, 300)
    heap, cost = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    lengths = token_files.code_lengths(counts)
    assert (lengths * counts).sum() == cost
    limited = token_files.code_lengths(2 ** np.arange(12), 5)
    assert limited.max() == 5 and (2.0 ** -limited).sum() == 1
    assert token_files.code_lengths(np.array([0, 7, 0])).tolist() == [0, 1, 0]
