import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import flow, lateness
from roadwatch.schema import MESSAGE_SCHEMA
from roadwatch.streaming import jobs
from roadwatch.streaming.topic import topic_file_stream
from tests.streamkit import drop_last_commit

DAY = 86400
D1 = 1709510400  # 2024-03-04 00:00 UTC, "day 1"


def _record(offset, car, t, arrival_s):
    value = f'{{"car":"{car}","card":1,"road_id":7,"time":{t},"speed":50.0}}'
    return ("passes", 0, offset, dt.datetime.fromtimestamp(arrival_s, dt.timezone.utc), value)


# Made-up passes: day 1 A, A, B; day 4 A; day 4 B; day 1 C, A -- five batches
# of 5 seconds of arrival each.
BATCHES = [
    [("A", D1 + 100), ("A", D1 + 200), ("B", D1 + 300)],
    [("A", D1 + 3 * DAY + 100)],
    [("B", D1 + 3 * DAY + 200)],
    [("C", D1 + 400), ("A", D1 + 500)],
]


def _records():
    arrival0 = D1 + 4 * DAY
    rows, offset = [], 0
    for b, passes in enumerate(BATCHES):
        for car, t in passes:
            rows.append(_record(offset, car, t, arrival0 + 5 * b + 1))
            offset += 1
    # Made-up rejects in the first batch: undecodable text, and a pass of
    # plate B on day 1 whose speed is not a number.
    at = dt.datetime.fromtimestamp(arrival0 + 2, dt.timezone.utc)
    rows.insert(0, ("passes", 1, 0, at, "{bad"))
    rows.insert(0, ("passes", 1, 1, at, f'{{"car":"B","card":1,"road_id":7,"time":{D1 + 50},"speed":"n/a"}}'))
    return rows


def test_closed_day_drops_late_passes(spark):
    from roadwatch.sources.messages import decode_pass_messages

    decoded = decode_pass_messages(spark.createDataFrame(_records(), MESSAGE_SCHEMA))
    kept = lateness.in_time(decoded, lateness.closings(decoded))
    assert {str(r.day): r.vehicles for r in flow.daily_vehicles(kept, "road_id").collect()}["2024-03-04"] == 2
    assert {str(r.day): r.passes for r in flow.daily_flow(kept).collect()} == {"2024-03-04": 3, "2024-03-07": 2}
    nolimit = {str(r.day): r.vehicles for r in flow.daily_vehicles(decoded, "road_id").collect()}
    assert nolimit["2024-03-04"] == 3


@pytest.mark.parametrize("cuts", [[], [1], [2, 4], [3, 5, 6, 7]])
def test_any_micro_batches_drop_the_same_passes(spark, scratch, cuts):
    records = _records()
    for i, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(records)])):
        spark.createDataFrame(records[start:end], MESSAGE_SCHEMA).write.parquet(f"{scratch}/topic/part={i}")
        for again in range(2):
            raw = topic_file_stream(spark, f"{scratch}/topic/part=*")
            jobs.start_daily_flow_watermarked(raw, f"{scratch}/out", f"{scratch}/ck", trigger={"availableNow": True}).awaitTermination()
            if not again:
                drop_last_commit(f"{scratch}/ck")
    assert {str(r.day): r.passes for r in jobs.read_daily_flow(spark, f"{scratch}/out").collect()} == {"2024-03-04": 3, "2024-03-07": 2}


def test_streaming_watermark_in_five_second_batches(spark, scratch):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = f"{scratch}/topic"
    os.makedirs(folder)
    records = _records()
    sizes = [len(b) for b in BATCHES]
    sizes[0] += 2
    start = 0
    for i, n in enumerate(sizes):
        chunk = records[start:start + n]
        start += n
        table = pa.Table.from_pylist(
            [dict(zip(MESSAGE_SCHEMA.fieldNames(), r)) for r in chunk],
            schema=pa.schema([("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
                              ("arrival_time", pa.timestamp("us", tz="UTC")), ("value", pa.string())]),
        )
        path = f"{folder}/part-{i:04d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    raw = topic_file_stream(spark, folder, max_files_per_trigger=1)
    q = jobs.start_road_vehicles_watermarked(raw, f"{scratch}/out", f"{scratch}/ck", trigger={"availableNow": True})
    q.awaitTermination()
    members = spark.read.parquet(f"{scratch}/out/members")
    got = {str(r.day): r.n for r in members.groupBy("day").agg(F.count_distinct("car").alias("n")).collect()}
    assert got["2024-03-04"] == 2
    raw = topic_file_stream(spark, folder, max_files_per_trigger=1)
    q = jobs.start_daily_flow_watermarked(raw, f"{scratch}/out2", f"{scratch}/ck2", trigger={"availableNow": True})
    q.awaitTermination()
    deltas = spark.read.parquet(f"{scratch}/out2/daily_flow")
    got = {str(r.day): r.n for r in deltas.groupBy("day").agg(F.sum("passes").alias("n")).collect()}
    assert got == {"2024-03-04": 3, "2024-03-07": 2}
