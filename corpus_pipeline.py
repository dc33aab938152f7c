"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it
keeps, with the columns it was given; the last returns sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import jobs, language, pieces
from roadwatch.llm.exact_copies import drop_copies
from roadwatch.llm.near_copies import drop_near_copies
from roadwatch.llm.repeated_spans import remove_repeats
from roadwatch.llm.storage import stored
from roadwatch.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in no language: null texts and those without a letter."""
    model = language.train(docs, pieces.read_vocabulary(jobs.tokenizer_path(jobs.PIECES)))
    if not model.languages:  # no text is labelled, so none can be told by the model
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text; null counts as empty."""
    return drop_copies(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class that shares 80 % of its five-word shingles; texts without words all stay."""
    return drop_near_copies(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one copy of each string of 200 bytes or more and remove the others; documents with nothing left go."""
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    left = remove_repeats(docs, keep_one=True).where(r"kept_text rlike '\\S'")
    return left.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return jobs.pack_tokens(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_near_copies),
    ("repeated strings", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
