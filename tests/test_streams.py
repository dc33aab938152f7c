import pytest
from pyspark.sql import functions as F

from roadwatch.operators import flow
from roadwatch.plans import topic
from roadwatch.sources import tables
from roadwatch.sources.checkpoint_file import checkpoint_history
from roadwatch.streaming import jobs
from roadwatch.streaming.topic import topic_file_stream
from tests.compare import spark_rows
from tests.streamkit import drop_last_commit, split_topic

TO_END = {"availableNow": True}
SCALE = "odd"


@pytest.fixture(scope="module")
def topic_files(root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("topic"))
    split_topic(f"{root}/{SCALE}", folder, 5)
    return folder


def run(spark, folder, start, out, checkpoint, **kw):
    raw = topic_file_stream(spark, folder, max_files_per_trigger=1)
    q = start(raw, out, checkpoint, trigger=TO_END, **kw)
    q.awaitTermination()
    return q


def run_twice_with_replay(spark, folder, start, base, **kw):
    """Run to the end, forget the last commit, run again (replays the last batch)."""
    out, ck = f"{base}/tables", f"{base}/checkpoint"
    q = run(spark, folder, start, out, ck, **kw)
    batches = q.lastProgress["batchId"] if q.lastProgress else None
    drop_last_commit(ck)
    run(spark, folder, start, out, ck, **kw)
    return out, batches


def test_daily_flow_stream_equals_batch(spark, root, topic_files, scratch):
    out, batches = run_twice_with_replay(spark, topic_files, jobs.start_daily_flow, scratch)
    assert batches is not None and batches >= 4
    want = flow.daily_flow(topic.decoded_passes(spark, f"{root}/{SCALE}"), "card")
    assert spark_rows(jobs.read_daily_flow(spark, out)) == spark_rows(want)
    rejects = jobs.read_rejects(spark, out)
    assert spark_rows(rejects) == spark_rows(topic.pass_message_rejects(spark, f"{root}/{SCALE}"))


def test_road_vehicles_stream_equals_batch(spark, root, topic_files, scratch):
    out, _ = run_twice_with_replay(spark, topic_files, jobs.start_road_vehicles, scratch)
    decoded = topic.decoded_passes(spark, f"{root}/{SCALE}")
    assert spark_rows(jobs.read_road_vehicles(spark, out)) == spark_rows(flow.daily_vehicles(decoded, "road_id"))
    members = jobs.read_road_members(spark, out)
    assert members.count() == members.distinct().count()


def test_road_vehicles_approx_stream_equals_batch(spark, root, topic_files, scratch):
    out, _ = run_twice_with_replay(spark, topic_files, jobs.start_road_vehicles_approx, scratch)
    decoded = topic.decoded_passes(spark, f"{root}/{SCALE}")
    assert spark_rows(jobs.read_road_vehicles_approx(spark, out)) == spark_rows(
        flow.daily_vehicles_approx(decoded, "road_id")
    )


def test_land_history_stream_lands_each_record_once(spark, root, topic_files, scratch):
    out, _ = run_twice_with_replay(spark, topic_files, jobs.start_land_history, scratch)
    from roadwatch.sources.messages import as_history

    want = as_history(topic.decoded_passes(spark, f"{root}/{SCALE}"))
    assert spark_rows(jobs.read_landed_history(spark, out)) == spark_rows(want)


def test_watchlist_trail_stream_equals_brute_force(spark, root, topic_files, scratch):
    import json

    edits_path = tables.table_path(f"{root}/{SCALE}", "watchlist_edits")
    out, _ = run_twice_with_replay(spark, topic_files, jobs.start_watchlist_trail, scratch, edits_path=edits_path)
    got = {r.car: (r.sightings, r.trail) for r in jobs.read_watchlist_trails(spark, out).collect()}
    edits = sorted(tables.watchlist_edits(spark, f"{root}/{SCALE}").collect(), key=lambda e: (e.edited_at, e.edit_id))

    def listed(car, at):
        state = False
        for e in edits:
            if e.edited_at > at:
                break
            if e.car == car:
                state = e.action == "add"
        return state

    decoded = topic.decoded_passes(spark, f"{root}/{SCALE}").collect()
    want = {}
    for p in decoded:
        if listed(p.car, p.arrival_time):
            want.setdefault(p.car, []).append(p)
    assert set(got) == set(want)
    for car, hits in want.items():
        sightings, trail = got[car]
        assert sightings == len(hits) == len(trail)
        times = [json.loads(t)["time"] for t in trail]
        assert times == sorted(times, reverse=True)
        expected = sorted((h.time, h.card, h.camera_id, h.speed) for h in hits)
        parsed = sorted((d["time"], d["card"], d.get("camera_id"), d["speed"]) for d in map(json.loads, trail))
        assert parsed == expected


def test_restart_resumes_from_last_commit(spark, root, topic_files, scratch):
    from tests.streamkit import hide, reveal
    import os

    files = sorted(os.path.join(topic_files, f) for f in os.listdir(topic_files) if f.startswith("part-"))
    later = files[3:]
    hide(later)
    try:
        out, ck = f"{scratch}/tables", f"{scratch}/checkpoint"
        run(spark, topic_files, jobs.start_daily_flow, out, ck)
        partial = jobs.read_daily_flow(spark, out).agg(F.sum("passes")).first()[0]
    finally:
        reveal(later, 2_000_000)
    run(spark, topic_files, jobs.start_daily_flow, out, ck)
    want = flow.daily_flow(topic.decoded_passes(spark, f"{root}/{SCALE}"), "card")
    assert partial < want.agg(F.sum("passes")).first()[0]
    assert spark_rows(jobs.read_daily_flow(spark, out)) == spark_rows(want)


def test_compaction_keeps_results(spark, root, topic_files, scratch):
    from tests.streamkit import hide, reveal
    import os

    files = sorted(os.path.join(topic_files, f) for f in os.listdir(topic_files) if f.startswith("part-"))
    later = files[2:]
    hide(later)
    try:
        out, ck = f"{scratch}/tables", f"{scratch}/checkpoint"
        q = run(spark, topic_files, jobs.start_road_vehicles, out, ck)
        upto = q.lastProgress["batchId"]
        jobs.compact_road_members(spark, out, upto)
        q = run(spark, topic_files, jobs.start_daily_flow, f"{scratch}/t2", f"{scratch}/c2")
        jobs.compact_daily_flow(spark, f"{scratch}/t2", q.lastProgress["batchId"])
    finally:
        reveal(later, 3_000_000)
    run(spark, topic_files, jobs.start_road_vehicles, out, ck)
    run(spark, topic_files, jobs.start_daily_flow, f"{scratch}/t2", f"{scratch}/c2")
    decoded = topic.decoded_passes(spark, f"{root}/{SCALE}")
    assert spark_rows(jobs.read_road_vehicles(spark, out)) == spark_rows(flow.daily_vehicles(decoded, "road_id"))
    assert spark_rows(jobs.read_daily_flow(spark, f"{scratch}/t2")) == spark_rows(flow.daily_flow(decoded, "card"))


def test_batch_preview_prints_first_documents(spark, root, topic_files, scratch, capfd):
    feed = tables.table_path(f"{root}/{SCALE}", "checkpoint_feed")
    out = f"{scratch}/tables"
    run(spark, topic_files, jobs.start_search_documents, out, f"{scratch}/checkpoint", feed_path=feed, preview_rows=3)
    shown = jobs.read_preview(spark, out)
    per_batch = {r.batch_id: r.n for r in shown.groupBy("batch_id").agg(F.count("*").alias("n")).collect()}
    assert per_batch and all(n <= 3 for n in per_batch.values())
    docs = {r.id for r in jobs.read_search_documents(spark, out).select("id").collect()}
    assert {r.id for r in shown.select("id").collect()} <= docs
    assert shown.columns[:3] == ["id", "car", "camera_id"]


@pytest.mark.parametrize("start,table,read,kwargs", [
    (jobs.start_sliding_flow, "flow_panes", jobs.read_sliding_flow, {}),
    (jobs.start_road_speed, "speed_panes", jobs.read_road_speed, {}),
    (jobs.start_road_vehicles_approx, "sketches", jobs.read_road_vehicles_approx, {}),
    (jobs.start_land_history, "history", jobs.read_landed_history, {}),
])
def test_compaction_of_each_table(spark, topic_files, scratch, start, table, read, kwargs):
    out, ck = f"{scratch}/tables", f"{scratch}/checkpoint"
    q = run(spark, topic_files, start, out, ck, **kwargs)
    before = spark_rows(read(spark, out), digits=10)
    jobs.compact_table(spark, out, table, q.lastProgress["batchId"] - 1)
    assert spark_rows(read(spark, out), digits=10) == before


def test_compaction_of_documents_and_trails(spark, root, topic_files, scratch):
    feed = tables.table_path(f"{root}/{SCALE}", "checkpoint_feed")
    edits = tables.table_path(f"{root}/{SCALE}", "watchlist_edits")
    out = f"{scratch}/docs"
    q = run(spark, topic_files, jobs.start_search_documents, out, f"{scratch}/c1", feed_path=feed)
    before = spark_rows(jobs.read_search_documents(spark, out))
    jobs.compact_table(spark, out, "documents", q.lastProgress["batchId"] - 1)
    assert spark_rows(jobs.read_search_documents(spark, out)) == before
    out = f"{scratch}/trail"
    q = run(spark, topic_files, jobs.start_watchlist_trail, out, f"{scratch}/c2", edits_path=edits)
    before = {r.car: (r.sightings, sorted(r.trail)) for r in jobs.read_watchlist_trails(spark, out).collect()}
    jobs.compact_table(spark, out, "trail", q.lastProgress["batchId"] - 1)
    after = {r.car: (r.sightings, sorted(r.trail)) for r in jobs.read_watchlist_trails(spark, out).collect()}
    assert after == before
