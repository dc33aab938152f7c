import datetime as dt
import os

from roadwatch.operators import dimension
from roadwatch.plans import dimensions
from roadwatch.sources import archive, checkpoint_file, tables
from roadwatch.streaming import jobs
from roadwatch.streaming.topic import topic_file_stream
from tests.compare import spark_rows


def test_loads_one_at_a_time_equal_all_loads(spark, root, scratch):
    d = f"{root}/odd"
    feed = tables.checkpoint_feed(spark, d)
    loads = sorted(r.load_id for r in feed.select("load_id").distinct().collect())
    table = f"{scratch}/dimension"
    for load in loads:
        dimension.load_into(spark, feed.where(f"load_id = {load}"), table)
    before = spark_rows(dimension.current(spark, table))
    dimension.load_into(spark, feed.where(f"load_id = {loads[-1]}"), table)
    assert spark_rows(dimension.current(spark, table)) == before
    assert before == spark_rows(dimensions.checkpoint_dimension_load(spark, d))


def test_location_file_reader(spark, scratch):
    path = f"{scratch}/cards.csv"
    # Made-up location file lines for the test.
    with open(path, "w") as f:
        f.write("10,117.1,31.1\n11,117.2\n10,117.3,31.3,extra\n\n12, 117.4 ,31.4\n")
    feed = checkpoint_file.read_location_file(spark, path, 1, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc))
    dim = {r.card: (r.lon, r.lat) for r in checkpoint_file.checkpoint_dimension(feed).collect()}
    assert dim == {10: (117.3, 31.3), 12: (117.4, 31.4)}
    reasons = sorted(r.reason for r in checkpoint_file.line_rejects(feed).collect())
    assert reasons == ["too_few_fields", "too_few_fields"]


def test_pass_archive_reader(spark, scratch):
    os.makedirs(f"{scratch}/archive")
    # Made-up archived passes for the test, one JSON object per line.
    lines = [
        '{"car":"皖A1","card":1,"road_id":2,"time":1709510400,"speed":50.5}',
        '{"car":"皖A1","card":1,"road_id":2,"time":1709510400,"speed":50.5}',
        '{bad',
        '{"car":"皖B2","card":"3","road_id":2,"time":1709510460,"speed":7}',
    ]
    with open(f"{scratch}/archive/part-0.json", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    passes = archive.archived_passes(spark, f"{scratch}/archive")
    assert sorted((r.car, r.card, r.speed) for r in passes.collect()) == [("皖A1", 1, 50.5), ("皖A1", 1, 50.5), ("皖B2", 3, 7.0)]
    assert [r.reason for r in archive.archive_rejects(spark, f"{scratch}/archive").collect()] == ["malformed"]


def test_archive_adds_only_what_the_history_lacks(spark, scratch):
    # Made-up archived passes for the test: one three times, one that the history has more often, and one with a null.
    passes = {"twice": '{"car":"A1","card":1,"road_id":2,"time":1709510400,"speed":50}', "held": '{"car":"B2","card":1,"road_id":2,"time":1709510400,"speed":7}',
              "null": '{"car":"C3","city_code":null,"card":1,"road_id":2,"time":1709596800,"speed":-0.0}'}
    os.makedirs(f"{scratch}/archive")
    with open(f"{scratch}/archive/part-0.json", "w", encoding="utf-8") as f:
        f.write("\n".join([passes["twice"]] * 3 + [passes["held"], passes["null"], "{bad"]) + "\n")
    landed = spark.createDataFrame(
        [("t", 0, i, dt.datetime(2024, 3, 5), v) for i, v in enumerate([passes["twice"], passes["held"], passes["held"]])],
        "topic string, kafka_partition int, kafka_offset long, arrival_time timestamp, value string")
    landed.write.parquet(f"{scratch}/topic")
    stream = topic_file_stream(spark, f"{scratch}/topic")
    jobs.start_land_history(stream, f"{scratch}/out", f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()
    before = spark_rows(jobs.read_landed_history(spark, f"{scratch}/out"))
    for _ in range(2):
        jobs.load_archive(spark, f"{scratch}/out", f"{scratch}/archive")
        rows = spark_rows(jobs.read_landed_history(spark, f"{scratch}/out"))
        assert rows >= before
        assert sorted((r[0], r[-1]) for r in (rows - before).elements()) == [("A1", None), ("A1", None), ("C3", None)]
    assert [r.reason for r in jobs.read_archive_rejects(spark, f"{scratch}/out").collect()] == ["malformed"] * 2
