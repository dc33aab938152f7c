"""Decoding the raw pass topic into typed passes, with a rejects output.

A record is identified by ``(topic, kafka_partition, kafka_offset)``; a
consumer restart delivers some records again, exactly repeated, and those
count once.  The same pass sent twice by a camera has two offsets and counts
twice.

``value`` must be a JSON object.  Required fields: ``car`` (a JSON string),
``card``, ``road_id``, ``time`` (JSON integers, or strings holding one) and
``speed`` (any JSON number, or a string holding one).  Optional fields
``city_code``, ``county_code``, ``camera_id``, ``orientation`` may be absent
or null.  Unknown fields and field order are ignored; strings are kept
exactly.

Parsing uses Spark's Variant type, which keeps the JSON type of every field,
so "a number sent as text" and "a field of the wrong type" can be told apart
without a Python UDF.  A rejected record gets one reason:

* ``malformed``     -- value null, empty, or not a parseable JSON object
* ``missing_field`` -- a required field absent or JSON null
* ``bad_type``      -- a required field of the wrong type
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import DECODED_FIELDS, MESSAGE_KEY

REQUIRED = ["car", "card", "road_id", "time", "speed"]
OPTIONAL_TEXT = ["city_code", "county_code", "camera_id", "orientation"]

# JSON text of an integer, and of any JSON number.
_JSON_INTEGER = r"^-?[0-9]+$"
_JSON_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Text that holds a number: an integer, or a decimal with an optional exponent.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _json_text(name: str) -> Column:
    """The field's JSON text (``"abc"``, ``7``, ``null``), null when absent."""
    return F.to_json(F.variant_get(F.col("_v"), f"$.{name}", "variant"))


def _type(name: str) -> Column:
    return F.schema_of_variant(F.variant_get(F.col("_v"), f"$.{name}", "variant"))


def _is_string(j: Column) -> Column:
    return j.startswith('"')


def _string(name: str) -> Column:
    return F.variant_get(F.col("_v"), f"$.{name}", "string")


def _integer(name: str) -> Column:
    """A JSON integer, or a JSON string holding one; else null."""
    j = F.col(f"_j_{name}")
    text = _string(name)
    return (
        # 7.0 is written as 7 again, but its type is still that of a decimal.
        F.when(j.rlike(_JSON_INTEGER) & (_type(name) == "BIGINT"), j.try_cast("bigint"))
        .when(_is_string(j) & text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("bigint"))
    )


def _number(name: str) -> Column:
    """Any JSON number, or a JSON string holding one; else null."""
    j = F.col(f"_j_{name}")
    text = _string(name)
    return (
        F.when(j.rlike(_JSON_NUMBER), j.try_cast("double"))
        .when(_is_string(j) & text.rlike(_NUMBER_TEXT), F.trim(text).try_cast("double"))
    )


def _text(name: str) -> Column:
    """A JSON string's exact text; null for any other JSON type."""
    return F.when(_is_string(F.col(f"_j_{name}")), _string(name))


def decode_values(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode the JSON text column ``value`` into the nine pass fields.

    Returns the ``keep`` columns (default: every input column), the nine
    fields and ``reason`` (null for a valid pass).  Each field's JSON text
    is taken once and its type read from that text.
    """
    # An object may repeat a field name; the last one counts.  Spark offers this only as a setting.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    keep = list(df.columns) if keep is None else list(keep)
    if "value" not in keep:
        keep.append("value")
    # As the only element of an array, so that text after the object shows.
    listed = df.select(*keep, F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))).alias("_list"))
    parsed = listed.select(*keep, F.variant_get("_list", "$[0]", "variant").alias("_v"),
                           F.variant_get("_list", "$[1]", "variant").isNull().alias("_alone"))
    is_object = F.col("_v").isNotNull() & F.col("_alone") & F.col("value").rlike(r"(?s)^\s*\{.*\}\s*$")
    fields = REQUIRED + OPTIONAL_TEXT
    texts = parsed.select(
        *keep, "_v", is_object.alias("_object"), *[_json_text(f).alias(f"_j_{f}") for f in fields]
    )
    missing = F.lit(False)
    for f in REQUIRED:
        j = F.col(f"_j_{f}")
        missing = missing | j.isNull() | (j == "null")
    decoded = {
        "car": _text("car"),
        "city_code": _text("city_code"),
        "county_code": _text("county_code"),
        "card": _integer("card"),
        "camera_id": _text("camera_id"),
        "orientation": _text("orientation"),
        "road_id": _integer("road_id"),
        "time": _integer("time"),
        "speed": _number("speed"),
    }
    typed = texts.select(*keep, "_object", missing.alias("_missing"),
                         *[e.alias(n) for n, e in decoded.items()])
    bad = F.lit(False)
    for f in REQUIRED:
        bad = bad | F.col(f).isNull()
    reason = (
        F.when(~F.col("_object"), F.lit("malformed"))
        .when(F.col("_missing"), F.lit("missing_field"))
        .when(bad, F.lit("bad_type"))
    )
    return typed.select(*keep, *[F.col(c) for c in DECODED_FIELDS[4:]], reason.alias("reason"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Topic records with the decoded pass fields and a ``reason`` (null for
    valid records); one output row per input row (redeliveries kept)."""
    coords = ["topic", "kafka_partition", "kafka_offset", "arrival_time", "value"]
    return decode_values(messages, coords)


def drop_redeliveries(records: DataFrame) -> DataFrame:
    """One row per record key; redelivered copies are identical, so any copy serves.

    De-duplicating on the key keeps the decoded fields and ``reason`` out of
    the grouping, so a later filter on ``reason`` cannot be pushed below the
    de-duplication into the decoding projection (where it would decode
    every record twice).
    """
    return records.dropDuplicates(MESSAGE_KEY)


def valid_passes(classified: DataFrame) -> DataFrame:
    """Valid decoded rows: topic coordinates plus the nine pass fields."""
    return classified.where(F.col("reason").isNull()).select(*DECODED_FIELDS)


def rejected_records(classified: DataFrame) -> DataFrame:
    """Rejected rows with their stored value and reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", "arrival_time", "value", "reason"
    )


def decode_pass_messages(messages: DataFrame) -> DataFrame:
    """Typed passes of the topic, one row per distinct valid record.

    Decoding happens before the de-duplication shuffle, so the shuffle moves
    narrow typed rows rather than raw JSON text.  The validity filter comes
    after the de-duplication: a filter above the decoding projection would
    be pushed below it and evaluate the decoding twice.
    """
    classified = classify_messages(messages)
    distinct = drop_redeliveries(classified.select(*DECODED_FIELDS, "reason"))
    return distinct.where(F.col("reason").isNull()).select(*DECODED_FIELDS)


def pass_message_rejects(messages: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct record that does not decode, with a reason."""
    classified = classify_messages(messages)
    # Only rejects keep their text through the shuffle.
    slim = classified.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    distinct = drop_redeliveries(slim)
    return distinct.where(F.col("reason").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", "arrival_time", "value", "reason"
    )


def as_history(decoded: DataFrame) -> DataFrame:
    """Decoded passes in the column order of the landed history."""
    from roadwatch.schema import HISTORY_FIELDS

    return decoded.withColumn("received_at", F.col("arrival_time")).select(*HISTORY_FIELDS)
