import datetime as dt

import duckdb
from pyspark.sql import functions as F

from roadwatch.operators.forecast import hourly_forecast
from roadwatch.plans.history import FORECAST_DAY
from roadwatch.sources import tables


def _by_hour(root, day):
    rows = duckdb.sql(f"""SELECT card, ("time" % 86400) // 3600 AS hour, count(*) AS n
        FROM read_parquet('{root}/pass_history.parquet') WHERE "time" // 86400 = DATE '{day}' - DATE '1970-01-01' GROUP BY ALL""").fetchall()
    return {(card, hour): n for card, hour, n in rows}


def test_better_than_last_week_and_blind_to_the_day_itself(spark, root):
    for scale in ("sf0.01", "sf0.1"):
        history = tables.pass_history(spark, f"{root}/{scale}")
        found = {(r["card"], r["hour"]): r["forecast"] for r in hourly_forecast(history, FORECAST_DAY).collect()}
        true, week_ago = _by_hour(f"{root}/{scale}", FORECAST_DAY), _by_hour(f"{root}/{scale}", FORECAST_DAY - dt.timedelta(7))
        assert len(found) == 24 * len({card for card, _ in found}) and min(found.values()) >= 0
        ours = sum((true.get(k, 0) - v) ** 2 for k, v in found.items())
        assert ours <= 0.65 * sum((true.get(k, 0) - week_ago.get(k, 0)) ** 2 for k in found)
    past = history.where(F.col("time") < (FORECAST_DAY - dt.date(1970, 1, 1)).days * 86400)
    again = {(r["card"], r["hour"]): r["forecast"] for r in hourly_forecast(past, FORECAST_DAY).collect()}
    assert again.keys() == found.keys() and all(abs(again[k] - v) < 1e-9 for k, v in found.items())


def test_rare_passes_and_none(spark):
    day = dt.date(1970, 1, 3)
    rows = spark.createDataFrame([(1, 0), (1, 90000), (2, 200000)], "card long, time long")
    found = {(r["card"], r["hour"]): r["forecast"] for r in hourly_forecast(rows, day).collect()}
    assert len(found) == 24 and found[1, 0] > 0 and found[1, 5] == 0
    assert hourly_forecast(rows.where("time > 190000"), day).count() == 0
