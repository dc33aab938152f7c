"""Streaming results don't depend on the order in which the topic arrives."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from roadwatch.plans import topic
from roadwatch.schema import MESSAGE_SCHEMA
from roadwatch.operators import flow
from roadwatch.streaming import jobs
from roadwatch.streaming.topic import topic_file_stream
from tests.streamkit import drop_last_commit, split_topic

ONCE = {"availableNow": True}


def _by_partition(source, folder):
    """One file per topic partition, as when one consumer lags days behind another."""
    table = pq.read_table(f"{source}/pass_messages.parquet")
    os.makedirs(folder)
    for i, part in enumerate(sorted(set(table["kafka_partition"].to_pylist()))):
        pq.write_table(table.filter(pc.equal(table["kafka_partition"], part)), f"{folder}/part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (1_000_000 + i, 1_000_000 + i))


def _reversed(source, folder):
    for i, path in enumerate(reversed(split_topic(source, folder, 4))):
        os.utime(path, (2_000_000 + i, 2_000_000 + i))


@pytest.mark.parametrize("split", [_by_partition, _reversed])
def test_no_record_is_lost(spark, root, scratch, split):
    source = f"{root}/sf0.001"
    split(source, f"{scratch}/topic")

    def run():
        raw = topic_file_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
        jobs.start_daily_flow(raw, f"{scratch}/out", f"{scratch}/ck", trigger=ONCE).awaitTermination()

    run()
    drop_last_commit(f"{scratch}/ck")
    run()
    expected = flow.daily_flow(topic.decode_pass_messages(spark, source), "card")
    found = jobs.read_daily_flow(spark, f"{scratch}/out")
    assert sorted(found.collect()) == sorted(expected.select("day", "card", "passes").collect())
    assert jobs.read_rejects(spark, f"{scratch}/out").count() == topic.pass_message_rejects(spark, source).count()


def test_records_that_do_not_decode_close_no_day(spark, scratch):
    import datetime as dt

    def value(card, day):
        time = int(dt.datetime(2024, 3, day, 8, tzinfo=dt.timezone.utc).timestamp())
        return f'{{"car":"A","card":{card},"road_id":1,"time":{time},"speed":1.0}}'

    arrival = dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc)
    batches = [[value(1, 4), "{bad"], [value(1, 4)], [value(1, 4)]]
    offset = 0
    for i, values in enumerate(batches):
        rows = [("passes", 0, offset + k, arrival, v) for k, v in enumerate(values)]
        offset += len(values)
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic/batch={i}")
        raw = topic_file_stream(spark, f"{scratch}/topic/batch=*")
        jobs.start_daily_flow_watermarked(raw, f"{scratch}/out", f"{scratch}/ck", trigger=ONCE).awaitTermination()
    assert [r["passes"] for r in jobs.read_daily_flow(spark, f"{scratch}/out").collect()] == [3]
