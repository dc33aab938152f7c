"""The operators applied to a folder of tables: ``documents``, ``embeddings`` and ``pages``.

Each job takes a session and the folder, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import encode, language, near_copies, pieces, repeated_sentences, repeated_spans, top_k
from roadwatch.llm.exact_copies import find_copies
from roadwatch.llm.main_text import main_text
from roadwatch.llm.packing import pack_documents
from roadwatch.llm.resampling import resample
from roadwatch.llm.storage import stored
from roadwatch.llm.token_files import read_token_files, write_token_files
from roadwatch.llm.tokens import tokenise
from roadwatch.session import run_dir
from roadwatch.sources.tables import read_table

WORD_TOKENIZER, PIECES = "word_bpe_49k.json", "piece_bpe_32k.model"
END_OF_TEXT = 1


def tokenizer_path(name: str) -> str:
    """A public vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _word_tokens(docs: DataFrame) -> DataFrame:
    with open(tokenizer_path(WORD_TOKENIZER), encoding="utf-8") as file:
        return tokenise(docs, file.read(), END_OF_TEXT)


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the class of documents that share 85 % of its five-word shingles."""
    found = near_copies.near_copies(read_table(spark, tables_dir, "documents"), percent=85)
    return found.withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences packed from all documents."""
    return pack_tokens(read_table(spark, tables_dir, "documents"))


def pack_tokens(docs: DataFrame) -> DataFrame:
    """Sequences of the permitted lengths that hold every document's tokens and its end token."""
    # Stored, so that a task doesn't hold the workers of both steps.
    return pack_documents(stored(_word_tokens(docs), "tokens"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids, with proof that they decode to its text."""
    vocabulary = pieces.read_vocabulary(tokenizer_path(PIECES))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.xxhash64("text").alias("hash"))
    encoded = encode.encode(docs.select("doc_id", "text", "hash"), vocabulary)
    # Stored, so that a task doesn't hold the workers of both steps.
    ids = stored(encoded.select("row.doc_id", "row.hash", "ids"), "piece_ids")
    return encode.decode(ids, vocabulary).select(
        "row.doc_id", F.size("row.ids").alias("n_tokens"), "row.ids",
        (F.xxhash64("text") == F.col("row.hash")).alias("round_trip"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files and read them back: where each starts, its size and checksum."""
    tokens = stored(_word_tokens(read_table(spark, tables_dir, "documents")), "tokens")
    folder = run_dir(spark, "token_files")
    write_token_files(tokens, folder)
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors to every fiftieth, by the inner product of components in whole 256ths."""
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    vectors = read_table(spark, tables_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), x.alias("vector"))
    found = top_k.top_k(vectors, vectors.where("id % 50 = 0"), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that occur elsewhere."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_spans.remove_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the sentences of passages that an earlier one has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_sentences.drop_repeated_sentences(docs).select("row.doc_id", "n_removed", "kept_text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them; the rest are held out."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    model = language.train(docs.where("not held_out"), pieces.read_vocabulary(tokenizer_path(PIECES)))
    found = language.identify(docs.select("doc_id", "text", "held_out"), model)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the one of the same text that stays."""
    found = find_copies(read_table(spark, tables_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents of 20 words or more, to resemble the texts of ``benchmark``."""
    drawn = resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return drawn.withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    found = main_text(read_table(spark, tables_dir, "pages")).withColumnRenamed("id", "page_id")
    return found.withColumn("n_chars", F.length("text").cast("long"))
