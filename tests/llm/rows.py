"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, row string, key int"


def prose(seed: int, words: int, pool: int = 400) -> str:
    draw = random.Random(seed)
    text = " ".join(f"w{draw.randrange(pool)}{'.' if k % 9 == 8 else ''}" for k in range(words))
    return text


def odd_texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, and texts that are null, empty, blank, short, long or not ASCII."""
    base, passage = prose(1, 300), prose(2, 80)
    near = base.split(" ")
    near[50] = "changed"
    texts = [base, base, base.replace(" ", "  "), " ".join(near), base.upper(), None, "", " \n\t", "one", "ONE", "one two three",
             f"{prose(3, 60)} {passage} {prose(4, 60)}", f"{prose(5, 60)} {passage} {prose(6, 60)}", "é" * 500, "日本語 \U0001f600 " * 60,
             "a" * 900, prose(7, 20_000), "\x00 \x01 x", "12345 !!! 678", prose(8, 120)]
    return dict(enumerate(texts, 10))


def odd_documents(spark: SparkSession) -> DataFrame:
    """The odd texts, with nulls and with columns named as the operators' own."""
    rows = [(i, t, "xx" if i % 2 else None, None, i % 3) for i, t in odd_texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
