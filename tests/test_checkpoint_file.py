import datetime as dt

from pyspark.sql import functions as F

from roadwatch.operators.lookup import locate_as_of
from roadwatch.schema import FEED_SCHEMA
from roadwatch.sources import checkpoint_file

L1 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
L2 = dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc)


def _feed(spark, lines):
    return spark.createDataFrame(lines, FEED_SCHEMA)


LINES = [
    (1, 1, L1, "card,lon,lat"),
    (1, 2, L1, "10,117.1,31.1"),
    (1, 3, L1, "11,117.2,31.2,341704,G1 gate"),
    (1, 4, L1, "12,117.3"),
    (1, 5, L1, ""),
    (1, 6, L1, "13,N/A,31.4"),
    (1, 7, L1, " 14 ,\t117.5 , 31.5"),
    (1, 8, L1, "10,117.15,31.15"),
    (1, 9, L1, "15,,31.6"),
    (2, 1, L2, "11,118.0,32.0"),
    (2, 2, L2, "16,118.1,32.1"),
]


def test_line_rejects(spark):
    rejects = {(r.load_id, r.line_no): r.reason for r in checkpoint_file.line_rejects(_feed(spark, LINES)).collect()}
    assert rejects == {
        (1, 1): "bad_number",
        (1, 4): "too_few_fields",
        (1, 5): "too_few_fields",
        (1, 6): "bad_number",
        (1, 9): "bad_number",
    }


def test_dimension_last_valid_line_wins(spark):
    dim = {r.card: (r.lon, r.lat, r.load_id, r.line_no)
           for r in checkpoint_file.checkpoint_dimension(_feed(spark, LINES)).collect()}
    assert dim[10] == (117.15, 31.15, 1, 8)
    assert dim[11] == (118.0, 32.0, 2, 1)
    assert dim[14] == (117.5, 31.5, 1, 7)
    assert 12 not in dim and 13 not in dim
    again = checkpoint_file.checkpoint_dimension(_feed(spark, LINES + LINES))
    assert sorted(again.collect()) == sorted(checkpoint_file.checkpoint_dimension(_feed(spark, LINES)).collect())


def test_dimension_as_of(spark):
    dim = checkpoint_file.checkpoint_dimension(_feed(spark, LINES), as_of=F.lit(dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)))
    got = {r.card: r.lon for r in dim.collect()}
    assert got[11] == 117.2 and 16 not in got


def test_history_lookup_equals_dimension_as_of(spark, root):
    from roadwatch.sources import tables

    feed = tables.checkpoint_feed(spark, f"{root}/sf0.01")
    history = checkpoint_file.checkpoint_history(feed)
    instants = [r.loaded_at for r in feed.select("loaded_at").distinct().collect()]
    probes = sorted({t + dt.timedelta(seconds=s) for t in instants for s in (-1, 0, 1)})
    cards = [r.card for r in checkpoint_file.valid_lines(feed).select("card").distinct().collect()]
    passes = spark.createDataFrame([(c, t) for c in cards for t in probes], "card long, arrival_time timestamp")
    located = {(r.card, r.arrival_time): (r.lon, r.lat) for r in locate_as_of(passes, history).collect()}
    for t in probes:
        dim = {r.card: (r.lon, r.lat) for r in checkpoint_file.checkpoint_dimension(feed, as_of=F.lit(t)).collect()}
        for c in cards:
            assert located[(c, t)] == dim.get(c, (None, None))
