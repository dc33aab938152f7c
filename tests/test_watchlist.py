import datetime as dt

from pyspark.sql import functions as F

from roadwatch.operators import watch
from roadwatch.schema import EDIT_SCHEMA
from roadwatch.sources import tables, watchlist


def _at(h):
    return dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)


def replay_listed(edits, at):
    """Plates listed at ``at`` by applying the edits one by one."""
    listed = set()
    for e in sorted(edits, key=lambda e: (e.edited_at, e.edit_id)):
        if e.edited_at > at:
            break
        if e.action == "add":
            listed.add(e.car)
        else:
            listed.discard(e.car)
    return listed


def test_snapshot_matches_replay(spark, root):
    edits_df = tables.watchlist_edits(spark, f"{root}/odd")
    edits = edits_df.collect()
    times = sorted({e.edited_at for e in edits})
    for at in times[:: max(1, len(times) // 8)] + [times[-1]]:
        got = {r.car for r in watchlist.snapshot(edits_df, F.lit(at)).collect()}
        assert got == replay_listed(edits, at)


def test_intervals_cover_exactly_the_listed_instants(spark, root):
    edits_df = tables.watchlist_edits(spark, f"{root}/sf0.01")
    edits = edits_df.collect()
    periods = watchlist.intervals(edits_df).collect()
    probes = sorted({e.edited_at + dt.timedelta(microseconds=d) for e in edits for d in (-1, 0, 1)})
    for at in probes:
        listed = {p.car for p in periods if p.listed_from <= at and (p.listed_until is None or at < p.listed_until)}
        assert listed == replay_listed(edits, at)
    by_car = {}
    for p in periods:
        by_car.setdefault(p.car, []).append(p)
    for ps in by_car.values():
        ps.sort(key=lambda p: p.listed_from)
        for a, b in zip(ps, ps[1:]):
            assert a.listed_until is not None and a.listed_until <= b.listed_from


def test_edit_reaches_only_later_passes(spark):
    edits = spark.createDataFrame(
        [(1, _at(0), "A", "add", None), (2, _at(2), "B", "add", None), (3, _at(2), "A", "remove", None)], EDIT_SCHEMA
    )
    passes = spark.createDataFrame(
        [("A", _at(1)), ("B", _at(1)), ("A", _at(3)), ("B", _at(3))], "car string, arrival_time timestamp"
    )
    hits = watch.hits_at_arrival(passes, watchlist.intervals(edits))
    got = sorted((h.car, h.t) for h in hits.select("car", F.unix_seconds("arrival_time").alias("t")).collect())
    assert got == [("A", int(_at(1).timestamp())), ("B", int(_at(3).timestamp()))]


def test_plates_match_exactly(spark):
    plates = spark.createDataFrame([("皖A1",), (" 皖A2",)], "car string")
    passes = spark.createDataFrame([("皖A1",), ("皖a1",), ("皖A2",), (None,), ("皖A1",)], "car string")
    assert sorted(r.car for r in watch.hits(passes, plates).collect()) == ["皖A1", "皖A1"]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_plates_match_all_pairs(spark):
    # Made-up plates: misread, in another spelling, very short, and with two characters in the other order.
    read = ["皖A123", "皖a123", " 皖A123 ", "京A123", "A123", "皖A1234", "皖A132", "", "x", "　皖A123", "𠀀A123", "未识别", " 未识别", None, "ß1", "SS1"]
    listed = ["皖A123", "A123 ", "X", "ß1", "皖A12"]
    passes = spark.createDataFrame([(c, t) for c in read for t in (5, 9, 9)], "car string, time long")
    want = []
    for car in listed:
        for other in read:
            if other is None or other.strip(" ") == "未识别" or car == other:
                continue
            a, b = ("".join(x.upper() if x.isascii() else x for x in plate.strip(" ")) for plate in (car, other))
            if _distance(a, b) <= 1:
                want.append((car, other, _distance(a, b), 3, 5, 9))
    found = watch.near_plates(passes, spark.createDataFrame([(c,) for c in listed], "car string"))
    assert sorted(map(tuple, found.collect())) == sorted(want)
