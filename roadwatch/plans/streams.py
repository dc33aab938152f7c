"""Streaming jobs run over the whole pass topic.

Each function starts the job's Structured Streaming query over the topic
records stored under ``tables_dir`` (one micro-batch per new file, up to
the end of the topic), writes its keyed tables into a fresh folder under
the cluster's shared checkpoint folder, and returns the result read back
through the table's merge rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import values
from roadwatch.plans import history
from roadwatch.session import run_dir
from roadwatch.sources import tables
from roadwatch.streaming import jobs
from roadwatch.streaming.topic import topic_file_stream

TO_END = {"availableNow": True}
# Files of each micro-batch, where the topic is cut into several: so many tasks can decode it.
FILES = 24


def _run(spark: SparkSession, tables_dir: str, name: str, start, **kwargs) -> str:
    """Run one streaming job over the stored topic to its end.

    With ``parts``, the topic is first cut by arrival into so many micro-batches of
    ``FILES`` files each, so that many tasks decode a batch.

    A bounded run skips the empty micro-batch that would only evict
    de-duplication state after the last data batch.
    """
    out = run_dir(spark, name)
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        return _run_to_end(spark, tables_dir, out, start, **kwargs)
    finally:
        spark.conf.set(key, before)


def _run_to_end(spark: SparkSession, tables_dir: str, out: str, start, parts: int = 1, **kwargs) -> str:
    path = tables.table_glob(tables_dir, "pass_messages")
    if parts > 1:
        path = f"{out}/topic"
        topic = tables.pass_messages(spark, tables_dir)
        topic.repartitionByRange(parts * FILES, "arrival_time", "kafka_offset").write.parquet(path)
    raw = topic_file_stream(spark, path, max_files_per_trigger=FILES if parts > 1 else None)
    query = start(raw, f"{out}/tables", f"{out}/checkpoint", trigger=TO_END, **kwargs)
    query.awaitTermination()
    return f"{out}/tables"


def daily_checkpoint_flow_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running passes per checkpoint per event day from the topic."""
    out = _run(spark, tables_dir, "daily_checkpoint_flow_stream", jobs.start_daily_flow)
    return jobs.read_daily_flow(spark, out)


def sliding_checkpoint_flow_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute sliding checkpoint flow (event time) from the topic."""
    out = _run(spark, tables_dir, "sliding_checkpoint_flow_stream", jobs.start_dashboard, metrics=(values.CARD_WINDOW,))
    return jobs.read_dashboard(spark, out, values.CARD_WINDOW).select(
        F.col("period").alias("window_end"), F.col("id").alias("card"), F.col("amount").alias("passes"))


def arrival_sliding_checkpoint_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute sliding checkpoint flow by arrival time."""
    out = _run(spark, tables_dir, "arrival_sliding_checkpoint_flow", jobs.start_sliding_flow, by_arrival=True)
    return jobs.read_sliding_flow(spark, out)


def road_speed_windows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-minute sliding mean road speed (event time) from the topic."""
    out = _run(spark, tables_dir, "road_speed_windows_stream", jobs.start_dashboard, metrics=(values.ROAD_SPEED,))
    return jobs.read_dashboard(spark, out, values.ROAD_SPEED).select(
        F.col("period").alias("window_end"), F.col("id").alias("road_id"), "avg_speed", F.col("amount").alias("passes"))


def arrival_road_speed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-minute sliding mean road speed by arrival time."""
    out = _run(spark, tables_dir, "arrival_road_speed_windows", jobs.start_road_speed, by_arrival=True)
    return jobs.read_road_speed(spark, out)


def daily_road_vehicles_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per road and day, the stored plate set's size, from the topic."""
    out = _run(spark, tables_dir, "daily_road_vehicles_stream", jobs.start_road_vehicles)
    return jobs.read_road_vehicles(spark, out)


def daily_road_vehicles_stream_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running approximate distinct vehicles per road and day from the topic."""
    out = _run(spark, tables_dir, "daily_road_vehicles_stream_approx", jobs.start_road_vehicles_approx)
    return jobs.read_road_vehicles_approx(spark, out)


def watchlist_trail_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trails of passes of plates listed at their arrival, from the topic."""
    edits = tables.table_path(tables_dir, "watchlist_edits")
    out = _run(spark, tables_dir, "watchlist_trail_stream", jobs.start_watchlist_trail, edits_path=edits)
    return jobs.read_watchlist_trails(spark, out)


def search_documents_stream(spark: SparkSession, tables_dir: str, on_missing: str = "keep") -> DataFrame:
    """Search documents upserted by id from the topic."""
    feed = tables.table_path(tables_dir, "checkpoint_feed")
    out = _run(spark, tables_dir, "search_documents_stream", jobs.start_search_documents,
               feed_path=feed, on_missing=on_missing)
    return jobs.read_search_documents(spark, out)


def search_index_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search table that the topic has filled, after the landed history was written over it by id."""
    feed = tables.table_path(tables_dir, "checkpoint_feed")
    out = _run(spark, tables_dir, "search_index_backfill", jobs.start_search_documents, feed_path=feed)
    jobs.backfill_search_documents(spark, out, history.search_documents(spark, tables_dir))
    return jobs.read_search_documents(spark, out)


def batch_preview(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """Print the first located documents of each micro-batch; return what was shown."""
    feed = tables.table_path(tables_dir, "checkpoint_feed")
    out = _run(spark, tables_dir, "batch_preview", jobs.start_search_documents,
               feed_path=feed, preview_rows=rows)
    return jobs.read_preview(spark, out)


def land_pass_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the topic as day-partitioned pass history; return the landed rows."""
    out = _run(spark, tables_dir, "land_pass_history", jobs.start_land_history)
    return jobs.read_landed_history(spark, out)


def _run_by_arrival(spark: SparkSession, tables_dir: str, name: str, start, parts: int = 3) -> str:
    """Run a job that needs the topic in order of arrival: a part at a time, each resumed from the last."""
    out, topic = run_dir(spark, name), tables.pass_messages(spark, tables_dir)
    # Whole slices of 5 seconds stay together.
    arrival = F.floor(F.unix_seconds("arrival_time") / 5)
    shares = [i / parts for i in range(1, parts)]
    cuts = topic.select(F.percentile_approx(arrival, shares)).first()[0] or []
    for i, (low, high) in enumerate(zip([None, *cuts], [*cuts, None])):
        part = topic if low is None else topic.where(arrival > low)
        (part if high is None else part.where(arrival <= high)).repartition(FILES).write.parquet(f"{out}/topic/part={i}")
        raw = topic_file_stream(spark, f"{out}/topic/part=*")
        start(raw, f"{out}/tables", f"{out}/checkpoint", trigger=TO_END).awaitTermination()
    return f"{out}/tables"


def daily_checkpoint_flow_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running daily checkpoint flow without passes that arrive over 24 hours after their day's end."""
    out = _run_by_arrival(spark, tables_dir, "daily_checkpoint_flow_watermarked", jobs.start_daily_flow_watermarked)
    return jobs.read_daily_flow(spark, out)


def daily_road_vehicles_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicles per road and day under the same bound."""
    out = _run_by_arrival(spark, tables_dir, "daily_road_vehicles_watermarked", jobs.start_road_vehicles_watermarked)
    return jobs.read_road_members(spark, out).groupBy("day", "road_id").agg(F.count_distinct("car").alias("vehicles"))


def dashboard_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that the live dashboards read, as it stands at the topic's latest arrival."""
    out = _run(spark, tables_dir, "dashboard_store", jobs.start_dashboard, parts=4, compact_every=2)
    as_of = tables.pass_messages(spark, tables_dir).select(F.max("arrival_time")).scalar()
    return values.live_values(jobs.read_dashboard(spark, out), as_of).drop("day")


def checkpoint_flow_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily checkpoint totals as stored by a stream of several batches, before and after a compaction."""
    out = _run(spark, tables_dir, "checkpoint_flow_compaction", jobs.start_daily_flow, parts=6, compact_every=4)
    before = jobs.read_daily_flow(spark, out).withColumnRenamed("passes", "passes_before")
    jobs.compact_daily_flow(spark, out)
    after = jobs.read_daily_flow(spark, out).withColumnRenamed("passes", "passes_after")
    return before.join(after, ["day", "card"], "full")
