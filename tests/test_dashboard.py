"""The stored values of the dashboards, and compactions that are cut short."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import flow, store
from roadwatch.plans import streams, topic
from roadwatch.streaming import jobs
from tests.streamkit import split_topic
from tests.test_streams import SCALE, run_twice_with_replay

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def topic_files(root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("topic"))
    split_topic(f"{root}/{SCALE}", folder, 3)
    return folder


def _flow(spark, out):
    return {(r["day"], r["card"]): r["passes"] for r in jobs.read_daily_flow(spark, out).collect()}


def test_a_compaction_cut_short_loses_and_doubles_nothing(spark, scratch, monkeypatch):
    def deliver(batch, passes):
        rows = spark.createDataFrame([(7, passes, dt.date(2024, 3, 4))], "card long, passes long, day date")
        store.write_batch(rows, f"{scratch}/daily_flow", batch, ("day",))

    key = (dt.date(2024, 3, 4), 7)
    for batch in range(3):
        deliver(batch, 10 ** batch)
    with monkeypatch.context() as cut:
        cut.setattr(store, "_publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            jobs.compact_daily_flow(spark, scratch, 1)
    assert store.latest_snapshot(spark, f"{scratch}/daily_flow") is None and _flow(spark, scratch) == {key: 111}
    for _ in range(2):
        jobs.compact_daily_flow(spark, scratch, 1)
        assert store.latest_snapshot(spark, f"{scratch}/daily_flow") == 1 and _flow(spark, scratch) == {key: 111}
    deliver(0, 1)
    deliver(3, 1000)
    assert _flow(spark, scratch) == {key: 1111}
    jobs.compact_daily_flow(spark, scratch)
    assert _flow(spark, scratch) == {key: 1111}


def test_totals_are_the_same_before_and_after_compaction(spark, root):
    found = streams.checkpoint_flow_compaction(spark, f"{root}/{SCALE}").collect()
    want = {(r["day"], r["card"]): r["passes"] for r in flow.daily_flow(topic.decoded_passes(spark, f"{root}/{SCALE}"), "card").collect()}
    assert {(r["day"], r["card"]): r["passes_before"] for r in found} == want
    assert all(r["passes_before"] == r["passes_after"] for r in found)


def test_backfilled_documents_outrank_the_topics(spark, root, topic_files, scratch, monkeypatch):
    from roadwatch.sources import tables

    feed = tables.table_path(f"{root}/{SCALE}", "checkpoint_feed")
    out, _ = run_twice_with_replay(spark, topic_files, jobs.start_search_documents, scratch, feed_path=feed)
    before = {r["id"]: r for r in jobs.read_search_documents(spark, out).collect()}
    some = sorted(before)[:2]
    docs = jobs.read_search_documents(spark, out).where(F.col("id").isin(some)).withColumn("camera_id", F.lit(None).cast("string"))
    added = docs.limit(1).withColumn("id", F.lit("new_1"))
    with monkeypatch.context() as cut:
        cut.setattr(store, "_publish", lambda *_: None)
        jobs.backfill_search_documents(spark, out, docs)
    assert jobs.read_search_documents(spark, out).where("camera_id is null").count() == sum(r["camera_id"] is None for r in before.values())
    for new in (docs, docs, added):
        jobs.backfill_search_documents(spark, out, new)
    after = {r["id"]: r for r in jobs.read_search_documents(spark, out).collect()}
    assert after.keys() == before.keys() | {"new_1"} and jobs.read_search_documents(spark, out).count() == len(after)
    assert all(after[i]["camera_id"] is None and after[i]["car"] == before[i]["car"] for i in some)
    assert all(after[i] == before[i] for i in before if i not in some)


def test_many_files_make_a_batch_of_the_stored_topic(spark, root):
    files = []

    def start(raw, out, checkpoint, trigger):
        return raw.writeStream.foreachBatch(lambda batch, _: files.append(batch.select(F.input_file_name()).distinct().count())).option(
            "checkpointLocation", checkpoint).trigger(**trigger).start()

    streams._run(spark, f"{root}/sf0.001", "batches", start, parts=3)
    assert len(files) == 3 and min(files) > 8
