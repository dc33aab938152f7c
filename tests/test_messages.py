import datetime as dt

from pyspark.sql import functions as F

from roadwatch.schema import MESSAGE_SCHEMA
from roadwatch.sources import messages

AT = dt.datetime(2024, 3, 4, 8, 0, tzinfo=dt.timezone.utc)
GOOD = '{"car":"皖A3K9Q2","city_code":"341300","county_code":"341309","card":315148,"camera_id":"315148-01","orientation":"E","road_id":9742,"time":1709510504,"speed":87.96}'


def _topic(spark, values):
    # Made-up topic records for the test; offsets are their positions.
    rows = [("passes", 0, i, AT, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _reasons(spark, values):
    df = messages.classify_messages(_topic(spark, values))
    return [r.reason for r in df.orderBy("kafka_offset").collect()]


def test_dirty_messages(spark):
    values = [
        GOOD,
        "{bad",
        "",
        None,
        '{"car":"X","card":1,"road_id":2,"time":3}',
        '{"car":"X","card":"7","road_id":2,"time":3,"speed":5}',
        '{"car":"X","card":1,"road_id":2,"time":3,"speed":"n/a"}',
        '{"car":null,"card":1,"road_id":2,"time":3,"speed":1.5}',
        '{"car":12,"card":1,"road_id":2,"time":3,"speed":1.5}',
        '{"card":1,"road_id":2.5,"time":3,"speed":1.5,"car":"Y"}',
        '[1,2]',
        '{"speed":"4.25","time":"3","road_id":2,"card":1,"car":"Z ","confidence":0.5}',
        '{"car":"X","card":1,"road_id":2,"time":3,"speed":1.5,"city_code":7}',
    ]
    assert _reasons(spark, values) == [
        None, "malformed", "malformed", "malformed", "missing_field", None, "bad_type",
        "missing_field", "bad_type", "bad_type", "malformed", None, None,
    ]
    rows = messages.classify_messages(_topic(spark, values)).orderBy("kafka_offset").collect()
    assert rows[5].card == 7 and rows[5].speed == 5.0
    assert rows[11].car == "Z " and rows[11].speed == 4.25 and rows[11].time == 3
    assert rows[12].city_code is None
    assert rows[0].car == "皖A3K9Q2" and rows[0].speed == 87.96 and rows[0].orientation == "E"


def test_redeliveries_count_once_and_camera_repeats_twice(spark):
    df = _topic(spark, [GOOD, GOOD])
    redelivered = df.where("kafka_offset = 0")
    topic = df.unionByName(redelivered)
    decoded = messages.decode_pass_messages(topic)
    assert decoded.count() == 2
    assert sorted(r.kafka_offset for r in decoded.collect()) == [0, 1]


def test_decoded_and_rejects_partition_the_records(spark, root):
    from roadwatch.sources import tables

    topic = tables.pass_messages(spark, f"{root}/odd")
    keys = ["topic", "kafka_partition", "kafka_offset"]
    valid = messages.decode_pass_messages(topic).select(*keys)
    rejects = messages.pass_message_rejects(topic).select(*keys)
    distinct = topic.select(*keys).distinct()
    assert valid.count() + rejects.count() == distinct.count()
    assert valid.join(rejects, keys).count() == 0
    reasons = {r.reason for r in messages.pass_message_rejects(topic).select("reason").distinct().collect()}
    assert reasons <= {"malformed", "missing_field", "bad_type"}
    assert messages.pass_message_rejects(topic).where(F.col("value").isNull() & (F.col("reason") != "malformed")).count() == 0


def test_only_whole_json_objects_are_valid(spark):
    values = [f"{GOOD} xyz", f"{GOOD}}}", f"{GOOD}{GOOD}", f"{GOOD},{GOOD}", f"\n\t{GOOD}\n", GOOD.replace('"car"', '"road_id":1,"car"', 1),
              GOOD.replace("315148,", "315148.0,"), GOOD.replace("315148,", "3.15148e5,")]
    assert _reasons(spark, values) == ["malformed"] * 4 + [None, None, "bad_type", "bad_type"]


def test_greatest_delay_is_exact_to_the_microsecond(spark):
    from roadwatch.operators.quality import late_arrival_profile

    at = dt.datetime(2024, 3, 4, 0, 0, 3, 141593, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(at, 1, 1709510400)], "arrival_time timestamp, card long, time long")
    assert late_arrival_profile(rows).first()["max_delay"] == 3.141593
