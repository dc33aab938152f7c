"""Stops, routes and episodes at the edges of blocks, buckets and days, against plain loops."""

import datetime as dt
import heapq
import random

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import companions, episodes, network

DAY = 86400
CAR_STOPS = "car string, time long, card long"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("together", [companions.MEETINGS, 50])
def test_companions_match_all_pairs_at_a_busy_checkpoint(spark, together):
    draw = random.Random(3)
    rows = {(f"v{draw.randrange(12)}", draw.randrange(1200), draw.choice((1, 1, 1, 2, 3))) for _ in range(300)}
    rows |= {("w", 600, 1), ("w", 1200, 2), ("edge", 540, 1), ("edge", 1260, 2), ("late", 539, 1), ("late", 1261, 2), ("late", 1260, 3)}
    watched = ["w", "v1", "v2", "unseen"]
    want = []
    for car in watched:
        for other in {r[0] for r in rows} - {car}:
            met = {r[1:] for r in rows if r[0] == car and any(o[0] == other and o[2] == r[2] and abs(o[1] - r[1]) <= 60 for o in rows)}
            if len({card for _, card in met}) >= 2:
                times = [t for t, _ in met]
                want.append((car, other, len({card for _, card in met}), len(met), min(times), max(times)))
    plates = spark.createDataFrame([(c,) for c in [*watched, "w"]], "car string")
    assert _rows(companions.companions(spark.createDataFrame(list(rows), CAR_STOPS), plates, together=together)) == sorted(want)
    assert ("w", "edge", 2, 2, 600, 1200) in want and not any(r[:2] == ("w", "late") for r in want)


def test_meetings_of_companions_are_not_shuffled(spark):
    rows = [(f"v{i}", 10 * (i % 6), 1) for i in range(300)] + [("v0", 1000, 2), ("v1", 1000, 2)]
    found = companions.companions(spark.createDataFrame(rows, CAR_STOPS), spark.createDataFrame([("v0",)], "car string"))
    assert _rows(found) == [("v0", "v1", 2, 2, 0, 1000)]
    # Only stops are dealt out; what they meet is neither grouped nor joined afterwards.
    after, before = found._jdf.queryExecution().optimizedPlan().toString().split("MapInArrow")
    assert "Repartition" in before and not any(step in after for step in ("Aggregate", "Join", "Repartition"))


@pytest.mark.parametrize("block", [10, 50, 86400])
def test_slow_windows_lie_in_one_episode(spark, block):
    draw = random.Random(2)
    rows = [(road, end, draw.choice((20.0, 25.0, 30.0, 29.9999999))) for road in (1, 2) for end in range(10, 900, 10) if draw.random() < 0.9]
    want = []
    for road in (1, 2):
        slow = {end: v for r, end, v in rows if r == road and round(v, 6) < 30}
        for start in [e for e in slow if e - 10 not in slow]:
            end = start
            while end + 10 in slow:
                end += 10
            want.append((road, start, end, min(slow[e] for e in range(start, end + 1, 10))))
    speed = spark.createDataFrame(rows, "road_id long, end long, avg_speed double").withColumn("window_end", F.timestamp_seconds("end"))
    found = episodes.slow_episodes(speed, block_seconds=block).select(
        "road_id", F.unix_seconds("started_at"), F.unix_seconds("ended_at"), "lowest_speed")
    assert _rows(found) == sorted(want)


def test_silences_longer_than_blocks_and_at_the_end(spark):
    rows = [(1, 0), (1, 100), (1, 1000), (2, 99), (2, 199), (2, 300), (3, 899), (4, 900), (5, 1000), (5, 1000)]
    found = episodes.silences(spark.createDataFrame(rows, "card long, time long"), 100)
    assert sorted(map(tuple, found.collect())) == [(1, 100, 1000, 900), (2, 199, 300, 101), (2, 300, None, 700), (3, 899, None, 101)]
    assert episodes.silences(spark.createDataFrame([], "card long, time long")).count() == 0


def test_quickest_ways_match_plain_search(spark, scratch):
    draw = random.Random(5)
    ends = {(draw.randrange(25), draw.randrange(25)): draw.randrange(0, 40) / 2 for _ in range(60)}
    # A chain, and two equally quick ways of which one has fewer links.
    ends |= {(100 + i, 101 + i): 1.0 for i in range(12)} | {(100, 103): 3.0, (1, 100): 5.0}
    links = {k: v for k, v in ends.items() if k[0] != k[1]}
    want = []
    for start in (1, 2, 999):
        found, heap = {}, [(0.0, 0, start)]
        while heap:
            seconds, n, card = heapq.heappop(heap)
            if card not in found:
                found[card] = (seconds, n)
                for (a, b), more in links.items():
                    if a == card:
                        heapq.heappush(heap, (seconds + more, n + 1, b))
        want += [(start, card, *way) for card, way in found.items()]
    table = spark.createDataFrame([(*k, v) for k, v in links.items()], "from_card long, to_card long, seconds double")
    starts = spark.createDataFrame([(1,), (2,), (999,)], "card long")
    assert _rows(network.reach_times(table, starts, scratch)) == sorted(want)
    assert (999, 999, 0.0, 0) in want
