"""Language of a text by unigram models that sum over every segmentation of its words.

All languages share one public vocabulary and differ in the probabilities of
its pieces.  The probability of a word is the sum over all ways to cut it into
pieces, computed by the forward algorithm, so no single segmentation decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.pieces import Group, Vocabulary, lattices
from roadwatch.llm.storage import stored
from roadwatch.llm.texts import text_runs
from roadwatch.llm.words import Words, words

UNKNOWN = "und"
RUN_BYTES = 4_000_000
# A longer word (a key, a link) is scored in parts of so many bytes.
WORD_BYTES = 64
# Keeps products of piece probabilities within range: about the inverse of a byte's probability.
_SCALE = 64.0


@dataclass
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    pieces: np.ndarray  # probability of each piece in each language
    vocabulary: Vocabulary


def _forward(group: Group, pieces: np.ndarray) -> list[np.ndarray]:
    """Probability of every beginning of the words, by length; ``pieces`` is by piece and language."""
    reached = [np.ones((len(group.members), pieces.shape[1]))]
    for edges in group.edges:
        total = np.zeros_like(reached[0])
        for start, rows, ids in edges:
            total[rows] += reached[start][rows] * pieces[ids]
        reached.append(total)
    return reached


def _expected(group: Group, pieces: np.ndarray, counts: np.ndarray, used: np.ndarray) -> None:
    """Add to ``used`` how often each piece occurs, over all segmentations of ``counts`` words in each language."""
    reached = _forward(group, pieces)
    share = counts / np.maximum(reached[-1], 1e-300)
    left = [np.zeros_like(share) for _ in range(group.length)] + [np.ones_like(share)]
    for end in range(group.length, 0, -1):
        for start, rows, ids in group.edges[end - 1]:
            step = pieces[ids] * left[end][rows]
            left[start][rows] += step
            found = reached[start][rows] * step * share[rows]
            for language in range(pieces.shape[1]):
                used[language] += np.bincount(ids, found[:, language], len(pieces))


def _scaled(pieces: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Probabilities by piece and language, times ``_SCALE`` for every byte."""
    return np.ascontiguousarray(pieces.T) * _SCALE ** vocabulary.sizes[:, None]


def _letters(texts: pa.Array) -> pa.Array:
    """Lower-cased texts with a space for every run of other characters than letters."""
    return pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.string())), r"[^\p{L}\p{M}]+", " ")


def _parts(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words' bytes, cut into parts of bounded length: starts, sizes, and each part's word."""
    buffer, offsets = found.buffer(" ")
    sizes = np.diff(offsets)
    counts = -(-sizes // WORD_BYTES)
    word = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)) * WORD_BYTES
    return buffer, start + offsets[word], np.minimum(sizes[word] - start, WORD_BYTES), word


def _count_pieces(pieces: np.ndarray, vocabulary: Vocabulary, languages: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, scaled = np.zeros(pieces.shape), _scaled(pieces, vocabulary)
        for batch in text_runs(batches, "text", RUN_BYTES):
            found = words(_letters(batch.column("text")))
            language = np.array([languages.index(x) for x in batch.column("lang").to_pylist()], np.int64)
            owner = np.repeat(language, np.diff(found.offsets))
            counts = np.stack([np.bincount(found.codes[owner == i], minlength=len(found.distinct)) for i in range(len(languages))])
            *parts, word = _parts(found)
            for group in lattices(*parts, vocabulary):
                _expected(group, scaled, counts[:, word[group.members]].T, used)
        language, piece = np.nonzero(used)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language.astype(np.int32)), pa.array(piece.astype(np.int32)), pa.array(used[language, piece])],
            ["language", "piece", "used"])
    return count


def _highest_hash(wanted: int, total: int) -> int:
    """The 64-bit hash up to which about ``wanted`` of ``total`` texts lie."""
    return min(2**64, 2**64 * wanted // total) - 2**63 - 1


def train(docs: DataFrame, vocabulary: Vocabulary, sample: int = 1000, rounds: int = 2,
          text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Fit piece probabilities to texts of known language; rows with a null are left out.

    About ``sample`` different texts of each language, chosen by their hashes, are
    enough for the vocabulary; languages' shares come from all rows.
    Probabilities start equal and are refined by ``rounds`` of
    expectation-maximisation.  Only totals by piece come to the driver.
    """
    known = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    hashed = F.xxhash64("text")
    totals = known.groupBy("lang").agg(F.count(F.lit(1)), F.approx_count_distinct(hashed)).sort("lang").collect()
    languages = [name for name, _, _ in totals]
    shares = np.array([rows for _, rows, _ in totals], float)
    pieces = np.full((len(languages), len(vocabulary.pieces)), 1 / len(vocabulary.pieces))
    if languages:
        part = F.create_map(*[F.lit(x) for name, _, texts in totals for x in (name, _highest_hash(sample, texts))])
        chosen = known.where(hashed <= part[F.col("lang")]).groupBy("lang", hashed.alias("hash")).agg(F.any_value("text").alias("text"))
        chosen = stored(chosen.select("text", "lang"), "language_sample")
        for _ in range(rounds):
            used = chosen.mapInArrow(_count_pieces(pieces, vocabulary, languages), "language int, piece int, used double")
            found = used.groupBy("language", "piece").agg(F.sum("used").alias("used")).toPandas()
            counts = np.full(pieces.shape, 0.1)
            counts[found["language"], found["piece"]] += found["used"]
            pieces = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, np.log(shares / max(1, shares.sum())), pieces, vocabulary)


def _with_text(batches: Iterator[pa.RecordBatch], place: int) -> Iterator[pa.RecordBatch]:
    """Each row's text as a column beside the row."""
    for batch in batches:
        row = batch.column("row")
        yield pa.RecordBatch.from_arrays([row, pc.struct_field(row, [place])], ["row", "text"])


def _predict(model: LanguageModel, place: int):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = _scaled(model.pieces, model.vocabulary)
        for batch in text_runs(_with_text(batches, place), "text", RUN_BYTES):
            found = words(_letters(batch.column("text")))
            *parts, word = _parts(found)
            scores = np.zeros((len(word), len(model.languages)))
            for group in lattices(*parts, model.vocabulary):
                scores[group.members] = np.log(np.maximum(_forward(group, scaled)[-1], 1e-300)) - group.length * np.log(_SCALE)
            by_word = [np.bincount(word, s, len(found.distinct)) for s in scores.T]
            total = np.stack([found.sums(s) for s in by_word]) + model.log_priors[:, None]
            best = total.argmax(axis=0)
            certain = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
            letters = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array(np.where(letters, np.array(model.languages, object)[best], UNKNOWN), pa.string()),
                pa.array(np.where(letters, certain, 0.0))], ["row", "lang_pred", "score"])
    return predict


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``row`` (the input row), ``lang_pred`` and ``score``, the probability of that language.

    Every word of the whole text counts.  A null text, or one without a
    letter, is ``und`` with a score of 0, as is every text if the model knows
    no language.  Of equally likely languages the first by name is taken.
    """
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = docs.select(row)
    if not model.languages:
        return rows.select("row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_predict(model, docs.columns.index(text_column)), f"row {kind}, lang_pred string, score double")
