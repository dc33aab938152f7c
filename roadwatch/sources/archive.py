"""Stored pass archives: one JSON object per text line, for backfills.

A pass archive is a set of text files with one pass per line, as replayed
onto the topic.  Lines are decoded by the topic decoder, so the same
validity rules and reject reasons apply; every line is a pass (there is no
record key, so repeated lines are repeated passes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.schema import PASS_FIELDS
from roadwatch.sources.messages import decode_values


def read_pass_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """The archive's lines as ``source_file, value`` (a stream when ``stream``)."""
    reader = spark.readStream if stream else spark.read
    lines = reader.text(path)
    return lines.select(F.input_file_name().alias("source_file"), F.col("value"))


def decode_pass_lines(lines: DataFrame) -> DataFrame:
    """Decoded lines: ``source_file``, the nine pass fields, ``value`` and ``reason``.

    The decoded row is emitted through a generator: a later filter on
    ``reason`` then stays above the decoding, where Catalyst would otherwise
    inline the decoding into the filter and run it twice per line.
    """
    decoded = decode_values(lines, ["source_file", "value"])
    return decoded.select(F.inline(F.array(F.struct(*decoded.columns))))


def archived_passes(spark: SparkSession, path: str) -> DataFrame:
    """Valid passes of an archive, in the nine-field layout."""
    decoded = decode_pass_lines(read_pass_lines(spark, path))
    return decoded.where(F.col("reason").isNull()).select(*PASS_FIELDS)


def archive_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an archive that do not decode, with their file and reason."""
    decoded = decode_pass_lines(read_pass_lines(spark, path))
    return decoded.where(F.col("reason").isNotNull()).select("source_file", "value", "reason")
