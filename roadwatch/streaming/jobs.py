"""The streaming jobs and the readers of their result tables.

Each ``start_*`` function takes the raw topic stream (``topic.py``), an
output folder and a checkpoint folder, and returns the running
``StreamingQuery``.  Each ``read_*`` function applies the table's merge rule
and returns the current result as a batch DataFrame.

Per micro-batch, every job also writes the batch's undecodable records to
``<out>/rejects``.
"""

from __future__ import annotations

import functools
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadwatch.functions.temporal import SECONDS_PER_DAY, event_day
from roadwatch.operators import documents, flow, lateness, store, values, watch, windows
from roadwatch.operators.lookup import locate_as_of
from roadwatch.schema import DECODED_FIELDS, EDIT_SCHEMA, FEED_SCHEMA, HISTORY_FIELDS, HISTORY_SCHEMA, MESSAGE_KEY, PASS_FIELDS
from roadwatch.sources import archive, checkpoint_file, watchlist
from roadwatch.sources.messages import classify_messages
from roadwatch.streaming.topic import distinct_records, records_and_first_visits

Handler = Callable[[DataFrame, int], None]

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
_DAY = T.StructField("day", T.DateType())


def _start(stream: DataFrame, handler: Handler, checkpoint: str, trigger: dict | None,
           name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    return writer.start()


def _with_rejects(out: str, body: Callable[[DataFrame, int], None], extra: list[str] | None = None) -> Handler:
    """Wrap a per-batch body: cache the batch, quarantine rejects, run the body.

    The body gets the decoded fields and the ``extra`` columns of valid records.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rejects = batch.where(F.col("reason").isNotNull()).select(*REJECT_SCHEMA.fieldNames())
            store.write_batch(rejects, f"{out}/rejects", batch_id)
            valid = batch.where(F.col("reason").isNull()).select(*DECODED_FIELDS, *(extra or []))
            body(valid, batch_id)
        finally:
            batch.unpersist()

    return handle


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined records of all batches, one row per record."""
    rows = store.read_batches(spark, f"{out}/rejects", store.with_batch_id(REJECT_SCHEMA)).drop("batch_id")
    return rows.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])


# --- running daily checkpoint flow ------------------------------------------------

_FLOW_SCHEMA = T.StructType([T.StructField("card", T.LongType()), T.StructField("passes", T.LongType())])


def _compact_before(spark: SparkSession, out: str, table: str, batch_id: int, every: int | None) -> None:
    """Fold the batches before ``batch_id``, which are complete by now, at each ``every``-th batch."""
    if every and batch_id and batch_id % every == 0:
        compact_table(spark, out, table, batch_id - 1)


def start_daily_flow(raw: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                     tz: str = "UTC", compact_every: int | None = None) -> StreamingQuery:
    """Running passes per checkpoint per event day; late passes credit their own day.

    With ``compact_every``, the stored deltas are folded at each so many batches.
    """

    def body(valid: DataFrame, batch_id: int) -> None:
        _compact_before(valid.sparkSession, out, "daily_flow", batch_id, compact_every)
        store.write_batch(flow.daily_flow(valid, "card", tz), f"{out}/daily_flow", batch_id, ("day",))

    return _start(distinct_records(raw), _with_rejects(out, body), checkpoint, trigger)


def read_daily_flow(spark: SparkSession, out: str) -> DataFrame:
    deltas = store.read_batches(spark, f"{out}/daily_flow", store.with_batch_id(_FLOW_SCHEMA, _DAY))
    return store.sum_merge(deltas, ["day", "card"], ["passes"]).select("day", "card", "passes")


# --- distinct vehicles per road and day (stored plate sets) ------------------------

_MEMBER_SCHEMA = T.StructType([T.StructField("road_id", T.LongType()), T.StructField("car", T.StringType())])


def start_road_vehicles(raw: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                        tz: str = "UTC", compact_every: int | None = None) -> StreamingQuery:
    """Per road and day, the set of plates seen (``members``) and its size (``values``).

    The streaming state knows which plates are new to their road and day, so
    a batch stores only those and adds their number to the stored size.
    """

    def body(valid: DataFrame, batch_id: int) -> None:
        spark = valid.sparkSession
        for table in ("members", "values"):
            _compact_before(spark, out, table, batch_id, compact_every)
        new = valid.where("new_visit").select("road_id", "car", event_day("time", tz).alias("day"))
        store.write_batch(new, f"{out}/members", batch_id, ("day",))
        values.add_shares(spark, f"{out}/values", values.day_vehicle_shares(valid, tz), batch_id)

    return _start(records_and_first_visits(raw, tz), _with_rejects(out, body, ["new_visit"]), checkpoint, trigger)


def read_road_members(spark: SparkSession, out: str) -> DataFrame:
    schema = store.with_batch_id(_MEMBER_SCHEMA, _DAY)
    return store.read_batches(spark, f"{out}/members", schema).select("day", "road_id", "car")


def read_road_vehicles(spark: SparkSession, out: str) -> DataFrame:
    found = values.read_values(spark, f"{out}/values", values.ROAD_DAY)
    return found.select("day", F.col("id").alias("road_id"), F.col("amount").alias("vehicles"))


# --- the dashboards' values ---------------------------------------------------------


def start_dashboard(raw: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                    metrics: tuple[str, ...] = values.METRICS, compact_every: int | None = None) -> StreamingQuery:
    """Keep the finished value of every metric, period and id in one stored table."""
    shares_of = {
        values.CARD_DAY: values.day_flow_shares,
        values.CARD_WINDOW: values.window_flow_shares,
        values.ROAD_DAY: values.day_vehicle_shares,
        values.ROAD_SPEED: values.window_speed_shares,
    }
    visits = values.ROAD_DAY in metrics

    def body(valid: DataFrame, batch_id: int) -> None:
        spark = valid.sparkSession
        _compact_before(spark, out, "values", batch_id, compact_every)
        passes = valid.where("not new_visit") if visits else valid
        shares = [shares_of[m](valid if m == values.ROAD_DAY else passes) for m in metrics]
        values.add_shares(spark, f"{out}/values", functools.reduce(DataFrame.unionByName, shares), batch_id)

    stream = records_and_first_visits(raw) if visits else distinct_records(raw)
    return _start(stream, _with_rejects(out, body, ["new_visit"] if visits else []), checkpoint, trigger)


def read_dashboard(spark: SparkSession, out: str, metric: str | None = None) -> DataFrame:
    return values.read_values(spark, f"{out}/values", metric)


# --- sliding windows (event time or arrival time) ---------------------------------

_PANE_COUNT = T.StructType([T.StructField("pane", T.LongType()), T.StructField("n", T.LongType())])
_PANE_SPEED = T.StructType(
    [T.StructField("pane", T.LongType()), T.StructField("speed_sum", T.DoubleType()), T.StructField("n", T.LongType())]
)


def _pane(by_arrival: bool, slide: int):
    return windows.pane_of_timestamp("arrival_time", slide) if by_arrival else windows.pane_of_seconds("time", slide)


def start_sliding_flow(raw: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                       slide: int = 60, by_arrival: bool = False) -> StreamingQuery:
    """Per-checkpoint pane counts; windows are assembled on read.

    Panes add up, so a late pass simply adds to its panes and every window
    containing them is corrected.
    """

    def body(valid: DataFrame, batch_id: int) -> None:
        panes = valid.groupBy(_pane(by_arrival, slide).alias("pane"), "card").agg(F.count(F.lit(1)).alias("n"))
        store.write_batch(panes, f"{out}/flow_panes", batch_id)

    return _start(distinct_records(raw), _with_rejects(out, body), checkpoint, trigger)


def read_sliding_flow(spark: SparkSession, out: str, size: int = 300, slide: int = 60) -> DataFrame:
    schema = store.with_batch_id(T.StructType([T.StructField("card", T.LongType())] + _PANE_COUNT.fields))
    panes = store.sum_merge(store.read_batches(spark, f"{out}/flow_panes", schema), ["pane", "card"], ["n"])
    return windows.window_counts(panes, "card", size, slide)


def start_road_speed(raw: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                     slide: int = 10, by_arrival: bool = False) -> StreamingQuery:
    """Per-road pane sums of speed and counts; windows are assembled on read."""

    def body(valid: DataFrame, batch_id: int) -> None:
        panes = windows.speed_panes(valid, "road_id", slide, _pane(by_arrival, slide))
        store.write_batch(panes, f"{out}/speed_panes", batch_id)

    return _start(distinct_records(raw), _with_rejects(out, body), checkpoint, trigger)


def read_road_speed(spark: SparkSession, out: str, size: int = 600, slide: int = 10) -> DataFrame:
    schema = store.with_batch_id(T.StructType([T.StructField("road_id", T.LongType())] + _PANE_SPEED.fields))
    panes = store.sum_merge(
        store.read_batches(spark, f"{out}/speed_panes", schema), ["pane", "road_id"], ["speed_sum", "n"]
    )
    return windows.mean_from_sums(windows.window_speed_sums(panes, "road_id", size, slide), "road_id")


# --- watchlist trails ---------------------------------------------------------------

_TRAIL_SCHEMA = T.StructType(
    [T.StructField("car", T.StringType()), T.StructField("time", T.LongType()), T.StructField("payload", T.StringType())]
)


def start_watchlist_trail(raw: DataFrame, out: str, checkpoint: str, edits_path: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append every pass of a plate listed at its arrival to that plate's trail.

    The edit log is re-read for every batch, so edits reach the next batch;
    a pass is matched against the listing periods, i.e. the list as it stood
    when the pass arrived.  Later edits never change earlier hits.
    """

    def body(valid: DataFrame, batch_id: int) -> None:
        edits = valid.sparkSession.read.schema(EDIT_SCHEMA).parquet(edits_path)
        hit_rows = watch.hits_at_arrival(valid, watchlist.intervals(edits))
        store.write_batch(watch.trail_entries(hit_rows), f"{out}/trail", batch_id)

    return _start(distinct_records(raw), _with_rejects(out, body), checkpoint, trigger)


def read_trail_entries(spark: SparkSession, out: str) -> DataFrame:
    return store.read_batches(spark, f"{out}/trail", store.with_batch_id(_TRAIL_SCHEMA)).drop("batch_id")


def read_watchlist_trails(spark: SparkSession, out: str) -> DataFrame:
    return watch.trails(read_trail_entries(spark, out)).select("car", "trail", "sightings")


# --- search documents -----------------------------------------------------------------

_DOC_ORDER = ["arrival_time", "card", "camera_id", "speed"]
_CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("card", T.LongType()),
        T.StructField("camera_id", T.StringType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("car", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("road_id", T.LongType()),
        T.StructField("orientation", T.StringType()),
        T.StructField("county_code", T.StringType()),
        T.StructField("city_code", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)


def start_search_documents(raw: DataFrame, out: str, checkpoint: str, feed_path: str,
                           trigger: dict | None = None, on_missing: str = "keep", preview_rows: int = 0) -> StreamingQuery:
    """Locate each pass and upsert one document per plate and second.

    The checkpoint file is re-read for every batch; each pass takes the
    location in effect at its arrival.  Within an id the latest arrival
    wins, then the greatest ``(card, camera_id, speed)``; the same rule
    merges batches on read, so the result does not depend on batching.
    With ``preview_rows`` > 0 the first documents of each batch are printed
    and kept under ``<out>/preview``.
    """

    def body(valid: DataFrame, batch_id: int) -> None:
        feed = valid.sparkSession.read.schema(FEED_SCHEMA).parquet(feed_path)
        located = locate_as_of(valid, checkpoint_file.checkpoint_history(feed), "arrival_time", on_missing)
        picked = documents.pick_documents(located, _DOC_ORDER)
        picked = picked.select(*_CANDIDATE_SCHEMA.fieldNames())
        store.write_batch(picked, f"{out}/documents", batch_id)
        if preview_rows:
            shown = documents.shape_documents(picked).orderBy("id").limit(preview_rows)
            shown.show(preview_rows, truncate=False)
            store.write_batch(shown, f"{out}/preview", batch_id)

    return _start(distinct_records(raw), _with_rejects(out, body), checkpoint, trigger)


def read_search_documents(spark: SparkSession, out: str) -> DataFrame:
    """One document per id: the backfilled one if there is one, else the topic's latest."""
    rows = store.read_batches(spark, f"{out}/documents", store.with_batch_id(_CANDIDATE_SCHEMA))
    picked = documents.pick_documents(rows.drop("batch_id"), _DOC_ORDER)
    return documents.put_over(documents.shape_documents(picked), _backfilled(spark, out))


def _backfilled(spark: SparkSession, out: str) -> DataFrame:
    version = store.latest_version(spark, f"{out}/backfill")
    if version is None:
        return spark.createDataFrame([], documents.DOCUMENT_SCHEMA)
    return store.read_version(spark, f"{out}/backfill", version, documents.DOCUMENT_SCHEMA)


def backfill_search_documents(spark: SparkSession, out: str, docs: DataFrame) -> None:
    """Write whole documents by id over those that the topic has put into the search table.

    Backfilled documents outrank the topic's, also later ones, and stay apart
    from them, so the job may run beside the stream.  Each run writes all of
    them as a new version, which counts once it is complete: a run that was
    cut short changes nothing, and a repeated one neither.
    """
    table = f"{out}/backfill"
    version = store.latest_version(spark, table)
    if version is None:
        store.write_version(docs.select(*documents.DOCUMENT_COLUMNS), table, 1)
    else:
        store.write_version(documents.put_over(_backfilled(spark, out), docs), table, version + 1)


def read_preview(spark: SparkSession, out: str) -> DataFrame:
    """The documents shown for each batch; none if no batch had a valid pass."""
    return store.read_batches(spark, f"{out}/preview", store.with_batch_id(documents.DOCUMENT_SCHEMA))


# --- landing the topic as pass history ----------------------------------------------------


def start_land_history(raw: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each valid record once to a day-partitioned pass history."""

    def body(valid: DataFrame, batch_id: int) -> None:
        landed = valid.withColumn("received_at", F.col("arrival_time")).select(
            *HISTORY_FIELDS, event_day("time").alias("day")
        )
        store.write_batch(landed, f"{out}/history", batch_id, ("day",))

    return _start(distinct_records(raw), _with_rejects(out, body), checkpoint, trigger)


def read_landed_history(spark: SparkSession, out: str) -> DataFrame:
    """All passes landed from the topic or added from an archive."""
    schema = store.with_batch_id(HISTORY_SCHEMA, _DAY)
    landed, added = (store.read_batches(spark, f"{out}/{table}", schema) for table in ("history", "archived"))
    return landed.unionByName(added).select(*HISTORY_FIELDS)


_ARCHIVE_REJECT = T.StructType([T.StructField(c, T.StringType()) for c in ("source_file", "value", "reason")])


def load_archive(spark: SparkSession, out: str, path: str) -> None:
    """Add the passes of an archive (text files, a JSON object per line) that the landed history lacks.

    Passes have no id, and one sent twice counts twice.  So the lines of each
    distinct pass are counted against the rows that the history has of it, and
    only the surplus is added, without a landing time.  A repeated load finds
    no surplus; one that was cut short leaves the rest of it to the next.  The
    additions are a table of their own, so the landing stream may go on.
    Lines that don't decode go to ``<out>/archive_rejects``.
    """
    table, schema = f"{out}/archived", store.with_batch_id(HISTORY_SCHEMA, _DAY)
    last = store.read_batches(spark, table, schema).agg(F.max("batch_id")).first()[0]
    number = 0 if last is None else last + 1
    held = read_landed_history(spark, out).select(*PASS_FIELDS, F.lit(-1).alias("n"))
    # Decoding costs the most, so both outputs share it; only rejects keep their text.
    lines = archive.decode_pass_lines(archive.read_pass_lines(spark, path)).withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist()
    passes = lines.where("reason is null").select(*PASS_FIELDS, F.lit(1).alias("n"))
    counts = passes.unionByName(held).groupBy(*PASS_FIELDS).agg(F.sum("n").alias("n"))
    surplus = counts.where("n > 0").select(*PASS_FIELDS, F.explode(F.sequence(F.lit(1), F.col("n"))))
    added = surplus.select(*PASS_FIELDS, F.lit(None).cast("timestamp").alias("received_at"), event_day("time").alias("day"))
    try:
        rejects = lines.where("reason is not null").select("source_file", "value", "reason")
        store.write_batch(rejects, f"{out}/archive_rejects", number)
        store.write_batch(added, table, number, ("day",))
    finally:
        lines.unpersist()


def read_archive_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Lines of loaded archives that gave no pass, once for each load."""
    return store.read_batches(spark, f"{out}/archive_rejects", store.with_batch_id(_ARCHIVE_REJECT)).drop("batch_id")


# --- approximate distinct vehicles ----------------------------------------------------------

_SKETCH_SCHEMA = T.StructType([T.StructField("road_id", T.LongType()), T.StructField("sketch", T.BinaryType())])


def start_road_vehicles_approx(raw: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                               tz: str = "UTC", lg_k: int = flow.HLL_LG_K) -> StreamingQuery:
    """One fixed-size plate sketch per road, day and batch; merged on read.

    Sketches ignore repeated plates, so redeliveries need no extra state.
    """

    def body(valid: DataFrame, batch_id: int) -> None:
        sketches = flow.daily_vehicle_sketches(valid, "road_id", tz, lg_k)
        store.write_batch(sketches.select("road_id", "sketch", "day"), f"{out}/sketches", batch_id, ("day",))

    return _start(raw.transform(classify_messages), _with_rejects(out, body), checkpoint, trigger)


def read_road_vehicles_approx(spark: SparkSession, out: str) -> DataFrame:
    rows = store.read_batches(spark, f"{out}/sketches", store.with_batch_id(_SKETCH_SCHEMA, _DAY))
    merged = rows.groupBy("day", "road_id").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("day", "road_id", F.hll_sketch_estimate("sketch").alias("vehicles_approx"))


# --- watermarked daily jobs (bounded state) ---------------------------------------------------


def _day_end(tz: str = "UTC"):
    from roadwatch.functions.temporal import day_index

    return F.timestamp_seconds((day_index("time", tz).cast("long") + 1) * F.lit(SECONDS_PER_DAY))


def _watermarked(raw: DataFrame, lateness_seconds: int) -> DataFrame:
    """Valid passes with ``day_end``; rows of closed days are dropped by Spark.

    The watermark is put on ``day_end`` (the UTC midnight ending the pass's
    day).  Day ends lie on the day grid, so a delay of ``lateness + 1 day``
    on ``day_end`` closes exactly the days whose end is at or before the
    greatest event time minus ``lateness``.  De-duplicating records together with
    ``day_end`` both drops passes of closed days and evicts their state.

    Records that don't decode are left out first, so that they can't close a
    day.  The generator keeps that filter above the decoding, which would
    otherwise run twice.
    """
    classified = classify_messages(raw).select(*DECODED_FIELDS, "reason")
    decoded = classified.select(F.inline(F.array(F.struct(*classified.columns))))
    valid = decoded.where(F.col("reason").isNull()).drop("reason").withColumn("day_end", _day_end())
    delay = f"{lateness_seconds + SECONDS_PER_DAY} seconds"
    return valid.withWatermark("day_end", delay).dropDuplicates([*MESSAGE_KEY, "day_end"])


def _in_time(out: str, body: Callable[[DataFrame, int], None], lateness_seconds: int) -> Handler:
    """Run the body on the batch's passes that arrive before their day closes.

    Spark's watermark moves once per micro-batch.  The stored closings judge
    each slice of arrivals within it, so that large batches give what small ones would.
    """
    table, schema = f"{out}/closings", store.with_batch_id(lateness.CLOSING_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store.write_batch(lateness.closings(batch, lateness_seconds), table, batch_id)
            closed = store.read_batches(batch.sparkSession, table, schema).where(F.col("batch_id") <= batch_id)
            body(lateness.in_time(batch, closed), batch_id)
        finally:
            batch.unpersist()

    return handle


def start_daily_flow_watermarked(raw: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                                 lateness_seconds: int = 86400) -> StreamingQuery:
    """Daily checkpoint flow that drops passes for days already closed."""

    def body(passes: DataFrame, batch_id: int) -> None:
        store.write_batch(flow.daily_flow(passes, "card"), f"{out}/daily_flow", batch_id, ("day",))

    return _start(_watermarked(raw, lateness_seconds), _in_time(out, body, lateness_seconds), checkpoint, trigger)


def start_road_vehicles_watermarked(raw: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                                    lateness_seconds: int = 86400) -> StreamingQuery:
    """Distinct vehicles per road and day that arrive before the day closes."""

    def body(passes: DataFrame, batch_id: int) -> None:
        seen = flow.distinct_visits(passes).select("road_id", "car", "day")
        store.write_batch(seen, f"{out}/members", batch_id, ("day",))

    return _start(_watermarked(raw, lateness_seconds), _in_time(out, body, lateness_seconds), checkpoint, trigger)


# --- compaction -------------------------------------------------------------------------------


def _tables() -> dict:
    """Per result table: (schema with batch_id, merge rule, partition columns)."""
    flow_panes = store.with_batch_id(T.StructType([T.StructField("card", T.LongType())] + _PANE_COUNT.fields))
    speed_panes = store.with_batch_id(T.StructType([T.StructField("road_id", T.LongType())] + _PANE_SPEED.fields))
    return {
        "daily_flow": (
            store.with_batch_id(_FLOW_SCHEMA, _DAY),
            lambda r: store.sum_merge(r, ["day", "card"], ["passes"]).select("card", "passes", "day"),
            ("day",),
        ),
        "members": (
            store.with_batch_id(_MEMBER_SCHEMA, _DAY),
            lambda r: r.select("road_id", "car", "day").distinct(),
            ("day",),
        ),
        "values": (
            values.SCHEMA,
            lambda r: values.latest_values(r),
            values.PARTITIONS,
        ),
        "flow_panes": (
            flow_panes,
            lambda r: store.sum_merge(r, ["pane", "card"], ["n"]).select("card", "pane", "n"),
            (),
        ),
        "speed_panes": (
            speed_panes,
            lambda r: store.sum_merge(r, ["pane", "road_id"], ["speed_sum", "n"]).select("road_id", "pane", "speed_sum", "n"),
            (),
        ),
        "sketches": (
            store.with_batch_id(_SKETCH_SCHEMA, _DAY),
            lambda r: r.groupBy("day", "road_id").agg(F.hll_union_agg("sketch").alias("sketch")).select("road_id", "sketch", "day"),
            ("day",),
        ),
        "documents": (
            store.with_batch_id(_CANDIDATE_SCHEMA),
            lambda r: documents.pick_documents(r.drop("batch_id"), _DOC_ORDER).select(*_CANDIDATE_SCHEMA.fieldNames()),
            (),
        ),
        "trail": (store.with_batch_id(_TRAIL_SCHEMA), lambda r: r.drop("batch_id"), ()),
        "history": (
            store.with_batch_id(HISTORY_SCHEMA, _DAY),
            lambda r: r.drop("batch_id"),
            ("day",),
        ),
    }


def compact_table(spark: SparkSession, out: str, table: str, upto: int | None = None) -> None:
    """Fold the batches of ``<out>/<table>`` up to committed batch ``upto`` into a snapshot.

    Without ``upto``, all stored batches are folded; only for a stream that has ended.
    """
    schema, merge, partition_by = _tables()[table]
    if upto is None:
        upto = store.read_batches(spark, f"{out}/{table}", schema).agg(F.max("batch_id")).first()[0]
        if upto is None:
            return
    store.compact(spark, f"{out}/{table}", schema, merge, upto, partition_by)


def compact_daily_flow(spark: SparkSession, out: str, upto: int | None = None) -> None:
    """Fold the deltas of batches up to ``upto`` into one snapshot of totals."""
    compact_table(spark, out, "daily_flow", upto)


def compact_road_members(spark: SparkSession, out: str, upto: int) -> None:
    """Fold the members of batches up to ``upto`` into one snapshot of the sets."""
    compact_table(spark, out, "members", upto)
