"""Judging URLs by rules and, where none fits, by a classifier of their characters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 2**14
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(url: Column) -> Column:
    """Runs of 3 and 4 characters of the host and of the path, marked by where they come from."""
    def runs(part: Column, mark: str, size: int) -> Column:
        text = F.concat(F.lit("^"), part, F.lit("$"))
        found = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1))
        return F.transform(found, lambda gram: F.concat(F.lit(mark), gram))

    return F.concat(*[runs(part(url), mark, size) for part, mark in ((host_of, "h"), (path_of, "p")) for size in (3, 4)])


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier to a small table ``url, blocked``; rows with a null are left out."""
    rows = labelled.dropna(subset=["url", "blocked"]).select(
        _grams(F.col("url")).alias("grams"), F.col("blocked").cast("double").alias("label"))
    hashed = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features")
    model = LogisticRegression(regParam=0.01, maxIter=50)
    return Pipeline(stages=[hashed, model]).fit(rows)


def judge(pages: DataFrame, rules: list[Rule], model: PipelineModel, id_column: str = "page_id",
          url_column: str = "url", threshold: float = 0.5) -> DataFrame:
    """Verdict on every URL: that of the longest rule that fits, else the classifier's.

    Returns ``id, host, path, rule, verdict, block_probability``.  A null URL,
    or one without ``://``, has an empty host and path; no rule fits it, and
    the classifier judges it by that.  ``rules`` become one expression, so
    that no row moves; hold thousands of rules in a joined table instead.
    """
    url = F.col(url_column)
    rows = pages.select(F.col(id_column).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"),
                        _grams(url).alias("grams"))

    def fits(rule: Rule) -> Column:
        host = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        return host & F.col("path").startswith(rule.path)

    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    longest_first = sorted(rules, key=lambda r: (-len(r.text), r.text))
    found = F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")))
                         for r in longest_first], none)
    scored = model.transform(rows.withColumn("found", found))
    probability = vector_to_array("probability").getItem(1)
    own = F.when(probability >= threshold, "block").otherwise("allow")
    return scored.select("id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", own).alias("verdict"), probability.alias("block_probability"))
