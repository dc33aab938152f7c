import json

from pyspark.sql import functions as F

from roadwatch.functions import (
    encode_pass,
    event_day,
    format_epoch,
    plate_digest,
    plate_digest_legacy,
    register_plate_hash,
)
from roadwatch.schema import PASS_SCHEMA


def test_event_day_midnight_in_two_zones(spark):
    df = spark.createDataFrame([(1704124800,), (1704124799,)], "time long")
    rows = df.select(event_day("time").alias("utc"), event_day("time", "Asia/Shanghai").alias("sh")).collect()
    assert [str(r.utc) for r in rows] == ["2024-01-01", "2024-01-01"]
    assert [str(r.sh) for r in rows] == ["2024-01-02", "2024-01-01"]


def test_event_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(1709510400,)], "time long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        day = df.select(event_day("time").alias("d")).first().d
        label = df.select(format_epoch(F.col("time"), "yyyy-MM-dd:HH:mm").alias("l")).first().l
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert str(day) == "2024-03-04"
    assert label == "2024-03-04:00:00"


def test_plate_digest_known_value_and_null(spark):
    df = spark.createDataFrame([("abcde",), (None,)], "car string")
    rows = df.select(plate_digest("car", "").alias("h"), plate_digest_legacy("car", "").alias("l")).collect()
    assert rows[0].h == "AB56B4D92B40713ACC5AF89985D4B786"
    assert rows[1].h is None
    assert rows[1].l == rows[1].l.upper() and len(rows[1].l) == 32
    null_text = df.select(plate_digest(F.lit("null"), "").alias("h")).first().h
    assert rows[1].l == null_text


def test_sql_function_equals_column_function(spark):
    name = register_plate_hash(spark, "cp-2024")
    df = spark.createDataFrame([("皖A3K9Q2",), ("x ",), (None,)], "car string")
    got = df.select(F.call_function(name, F.col("car")).alias("a"), plate_digest("car", "cp-2024").alias("b"))
    for r in got.collect():
        assert r.a == r.b


def test_encode_pass_round_trips_and_omits_nulls(spark):
    row = ("皖A3K9Q2", None, "341309", 315148, "315148-01", None, 9742, 1709510504, 87.96)
    df = spark.createDataFrame([row], PASS_SCHEMA)
    text = df.select(encode_pass().alias("j")).first().j
    parsed = json.loads(text)
    assert "city_code" not in parsed and "orientation" not in parsed
    assert parsed["car"] == "皖A3K9Q2" and parsed["card"] == 315148 and parsed["speed"] == 87.96
    assert isinstance(parsed["time"], int)
