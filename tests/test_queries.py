"""Jobs whose results are checked by laws, brute force or held-out accuracy."""

import json

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import incremental, serving
from roadwatch.operators.lookup import UnknownCheckpointError
from roadwatch.plans import history
from roadwatch.schema import PASS_FIELDS
from roadwatch.sources import tables


def test_encode_passes_round_trip(spark, root):
    d = f"{root}/odd"
    src = tables.pass_history(spark, d).collect()
    enc = history.encode_passes(spark, d).collect()
    assert len(enc) == len(src)
    want = sorted((tuple(getattr(r, f) for f in PASS_FIELDS) for r in src), key=repr)
    got = sorted((tuple(json.loads(r.payload).get(f) for f in PASS_FIELDS) for r in enc), key=repr)
    assert got == want


def test_sighting_trails_brute_force(spark, root):
    d = f"{root}/odd"
    from roadwatch.plans.dimensions import watchlist_snapshot

    listed = {r.car for r in watchlist_snapshot(spark, d).collect()}
    rows = [r for r in tables.pass_history(spark, d).collect() if r.car in listed]
    got = {r.car: r for r in history.sighting_trails(spark, d).collect()}
    want = {}
    for r in rows:
        want.setdefault(r.car, []).append(r)
    assert set(got) == set(want)
    for car, hits in want.items():
        g = got[car]
        assert g.sightings == len(hits) and g.first_time == min(h.time for h in hits) and g.last_time == max(h.time for h in hits)
        parsed = [json.loads(t) for t in g.trail]
        assert [p["time"] for p in parsed] == sorted((h.time for h in hits), reverse=True)
        assert sorted((tuple(p.get(f) for f in PASS_FIELDS) for p in parsed), key=repr) == sorted(
            (tuple(getattr(h, f) for f in PASS_FIELDS) for h in hits), key=repr
        )
    keys = {r.key: r.entries for r in history.trail_serving_lists(spark, d).collect()}
    assert keys == {f"watch|{car}": list(g.trail) for car, g in got.items()}


def test_approx_vehicles_within_bounds(spark, root):
    for scale in ("sf0.01", "odd"):
        d = f"{root}/{scale}"
        exact = {(r.day, r.road_id): r.vehicles for r in history.daily_road_vehicles(spark, d).collect()}
        approx = {(r.day, r.road_id): r.vehicles_approx for r in history.daily_road_vehicles_approx(spark, d).collect()}
        assert set(exact) == set(approx)
        close = sum(abs(approx[k] - v) <= 0.05 * v + 1 for k, v in exact.items())
        assert close >= 0.95 * len(exact)
        assert all(abs(approx[k] - v) <= 0.15 * v + 2 for k, v in exact.items())


def test_speed_hashes_carry_mean_and_count(spark, root):
    d = f"{root}/sf0.01"
    speed = {(r.window_end, r.road_id): (r.avg_speed, r.passes) for r in history.road_speed_windows(spark, d).collect()}
    hashes = history.speed_window_serving_hashes(spark, d).collect()
    assert len(hashes) == len(speed)
    sample = hashes[0]
    assert set(sample.fields) == {"avgSpeed", "sumCar"} and sample.ttl_seconds == 86400
    assert sample.key.startswith("road_speed|2024-03-") and sample.key.count("|") == 2
    total = sum(int(h.fields["sumCar"]) for h in hashes)
    assert total == sum(p for _, p in speed.values())


def test_unknown_checkpoint_options(spark, root):
    d = f"{root}/sf0.01"
    with pytest.raises(UnknownCheckpointError):
        history.located_passes(spark, d, on_missing="error")
    dropped = history.located_passes(spark, d).count() - history.located_passes_known_only(spark, d).count()
    assert dropped == history.unknown_checkpoint_passes(spark, d).agg(F.sum("passes")).first()[0]


def test_expiry_window(spark):
    import datetime as dt

    base = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    table = spark.createDataFrame([(1, base + dt.timedelta(hours=23))], "card long, last_write timestamp")
    def live(hours):
        return serving.live_keys(table, F.lit(base + dt.timedelta(hours=hours))).count()

    assert live(46) == 1 and live(47) == 0


def test_incremental_reruns_change_nothing(spark, root, scratch):
    d = f"{root}/odd"
    hist = tables.pass_history(spark, d)
    table = f"{scratch}/totals"
    dates = sorted(r.received_date for r in hist.select(incremental.received_date().alias("received_date")).distinct().collect())
    for day in reversed(dates):
        incremental.merge_received(hist, table, [day])
    incremental.merge_received(hist, table, dates[:2])
    incremental.merge_received(hist, table, [dates[-1]])
    got = incremental.read_totals(spark, table)
    want = history.daily_checkpoint_flow(spark, d)
    assert sorted(got.collect()) == sorted(want.collect())
    assert incremental.merged_dates(spark, table).count() == len(dates)


def test_roster_and_vehicles_agree(spark, root):
    d = f"{root}/odd"
    roster = {(r.day, r.road_id): r for r in history.road_vehicle_roster(spark, d).collect()}
    for r in roster.values():
        assert list(r.cars) == sorted(set(r.cars), key=lambda s: s.encode("utf-8")) and r.vehicles == len(r.cars)
    hashed = {(r.day, r.road_id): r for r in history.pseudonymised_road_roster(spark, d).collect()}
    assert {k: r.vehicles for k, r in hashed.items()} == {k: r.vehicles for k, r in roster.items()}


def test_flow_laws(spark, root):
    d = f"{root}/odd"
    rows = tables.pass_history(spark, d).count()
    for job in (history.daily_checkpoint_flow, history.daily_checkpoint_flow_local):
        assert job(spark, d).agg(F.sum("passes")).first()[0] == rows
    top = history.busiest_checkpoints_daily(spark, d)
    assert top.groupBy("day").agg(F.max("rank").alias("m")).where("m > 10").count() == 0
    vehicles = history.daily_road_vehicles(spark, d).alias("v")
    speed = history.road_daily_speed(spark, d)
    assert vehicles.count() >= speed.count()
