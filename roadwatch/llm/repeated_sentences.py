"""Passages that documents share, found by runs of consecutive sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.storage import stored

# Sentences in a passage, and the words that it must hold, so that a few short
# sentences that many writers use aren't taken for a copied passage.
RUN, WORDS = 2, 12
# Chinese and Japanese set no space after a sentence; Thai and Lao set one there and no mark.
_END = re.compile("(?:[.!?\u061f\u06d4\u0964\u0f0d\u104b\u17d4\u0e00-\u0eff](?=\\s)|[\u3002\uff01\uff1f\uff61][\u3002\uff01\uff1f\uff61\u300d\u300f\uff09\u201d\u2019]*|\n)\\s*")
# About a word each in scripts that set no space between words: two Chinese or
# Japanese characters, or four Thai, Lao, Tibetan, Burmese or Khmer ones.
_UNSPACED = re.compile("[\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]{2}|[\u0e00-\u109f\u1780-\u17ff]{4}")


def sentences(text: str) -> list[str]:
    """The sentences of a text with the white space after each; joined, they are the text."""
    ends = [m.end() for m in _END.finditer(text)]
    return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)]) if a < b]


def _passages(sizes: list[int], run: int, words: int) -> Iterator[tuple[int, int]]:
    """Start and end of the shortest passages from each sentence on and up to each, given the sentences' words.

    Any passage of ``run`` sentences and ``words`` words or more is covered by those within it.
    """
    ends, end, total = [], 0, 0
    for start, size in enumerate(sizes):
        while end < len(sizes) and (end - start < run or total < words):
            total += sizes[end]
            end += 1
        if end - start < run or total < words:
            break
        ends.append(end)
        total -= size
    for start, (end, following) in enumerate(zip(ends, [*ends[1:], len(sizes) + 1])):
        for stop in range(end, max(end + 1, following)):
            yield start, stop


def _runs(run: int, words: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows, places, ends = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                marks, sizes = [], []
                for sentence in sentences(text):
                    split = sentence.split()
                    marks.append(xxhash.xxh64_digest(" ".join(split)))
                    sizes.append(len(split) + (0 if sentence.isascii() else len(_UNSPACED.findall(sentence))))
                for at, end in _passages(sizes, run, words):
                    hashes.append(xxhash.xxh64_intdigest(b"".join(marks[at:end])) - 2**63)
                    rows.append(row)
                    places.append(at)
                    ends.append(end)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes, pa.int64()), batch.column("id").take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()),
                 pa.array(ends, pa.int32())], ["run", "id", "at", "end"])
    return runs


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = [], []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True):
            covered = {k for place in places or () for k in range(place["at"], place["end"])}
            texts.append("".join(s for i, s in enumerate(sentences(text)) if i not in covered) if covered else text)
            counts.append(len(covered))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                         ["row", "kept_text", "n_removed"])


def drop_repeated_sentences(docs: DataFrame, run: int = RUN, words: int = WORDS, id_column: str = "doc_id",
                            text_column: str = "text") -> DataFrame:
    """Remove every passage of ``run`` sentences and ``words`` words or more that was seen before.

    Sentences end with ``.``, ``!``, ``?`` or their like in other scripts, or
    with the line; white space within them doesn't count.  They may be as
    short as a word: the whole passage has to hold ``words``.  Of equal
    passages the first stays, by document id and place; every later one goes,
    in the same document too.

    Returns ``row`` (the input row), ``kept_text`` and ``n_removed``
    (sentences).  A null text stays null.  Rows of a null id stay as they
    are; rows that repeat an id and a text count as one.
    """
    text = docs[text_column]
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = docs.select(row, docs[id_column].alias("id"), text.alias("text"))
    kind, key = rows.schema["row"].dataType.simpleString(), rows.schema["id"].dataType.simpleString()
    runs = rows.where("id is not null and text is not null").select("id", "text").mapInArrow(
        _runs(run, words), f"run long, id {key}, at int, end int")
    firsts = stored(runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "at")).alias("first")).where(
        "n > 1").select("run", "first"), "repeated_runs")
    later = runs.join(firsts, "run").where(F.struct("id", "at") != F.col("first"))
    places = stored(later.groupBy(F.col("id").alias("_id")).agg(F.collect_set(F.struct("at", "end")).alias("places")), "repeated_sentences")
    found = rows.join(places, F.col("id") == F.col("_id"), "left")
    changed = found.where("text is not null").select("row", "text", "places").mapInArrow(
        _drop, f"row {kind}, kept_text string, n_removed long")
    return changed.unionByName(rows.where("text is null").select("row", F.col("text").alias("kept_text"), F.lit(0).cast("long").alias("n_removed")))
