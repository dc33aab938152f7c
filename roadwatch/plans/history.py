"""Jobs over the landed pass history (``pass_history``).

Days are calendar dates of the event time (epoch seconds) in UTC unless a
zone is given.  Every row is a pass: identical rows count separately.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.digest import plate_digest, plate_digest_legacy, register_plate_hash
from roadwatch.functions.encoding import encode_pass
from roadwatch.functions.keys import document_id
from roadwatch.operators import companions, documents, episodes, flow, forecast, incremental, lookup, network, quality, routes, serving, watch, windows
from roadwatch.schema import HISTORY_FIELDS
from roadwatch.session import run_dir
from roadwatch.sources import checkpoint_file, tables, watchlist

# Zone of the checkpoints' local days (UTC+8, no daylight saving).
LOCAL_TZ = "Asia/Shanghai"
# Salt appended to plates before hashing.
PLATE_SALT = "cp-2024"
# Day that is forecast by default (UTC).
FORECAST_DAY = date(2024, 3, 17)


def _history(spark, tables_dir) -> DataFrame:
    return tables.pass_history(spark, tables_dir)


def _dimension(spark, tables_dir) -> DataFrame:
    return checkpoint_file.checkpoint_dimension(tables.checkpoint_feed(spark, tables_dir))


def _listed(spark, tables_dir) -> DataFrame:
    return watchlist.snapshot(tables.watchlist_edits(spark, tables_dir))


# --- flow --------------------------------------------------------------------------


def daily_checkpoint_flow(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Passes per checkpoint per event day."""
    return flow.daily_flow(_history(spark, tables_dir), "card", tz)


def daily_checkpoint_flow_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily checkpoint flow with days cut at local midnight."""
    return daily_checkpoint_flow(spark, tables_dir, LOCAL_TZ)


def busiest_checkpoints_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest checkpoints of each day (ties: smaller id first)."""
    return flow.top_per_day(daily_checkpoint_flow(spark, tables_dir), k, "card", "passes")


def located_daily_checkpoint_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily checkpoint flow with each checkpoint's location (null if unknown)."""
    daily = daily_checkpoint_flow(spark, tables_dir)
    return lookup.locate(daily, _dimension(spark, tables_dir), "keep")


def daily_checkpoint_flow_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals kept by merging each received date's counts into a stored table.

    Every received date present is merged (a rerun of a date replaces its
    earlier contribution), then the stored totals are read back.
    """
    table = run_dir(spark, "daily_checkpoint_flow_incremental") + "/totals"
    incremental.merge_received(_history(spark, tables_dir), table)
    return incremental.read_totals(spark, table)


# --- vehicles per road ---------------------------------------------------------------


def distinct_road_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct plate seen on each road on each day."""
    return flow.distinct_visits(_history(spark, tables_dir), "road_id")


def road_vehicle_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per road and day: the sorted plate set and its size."""
    return flow.vehicle_roster(distinct_road_visits(spark, tables_dir), "road_id")


def daily_road_vehicles(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Exact distinct vehicles per road per day."""
    return flow.daily_vehicles(_history(spark, tables_dir), "road_id", tz)


def daily_road_vehicles_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicles per road per local day."""
    return daily_road_vehicles(spark, tables_dir, LOCAL_TZ)


def daily_road_vehicles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct vehicles per road per day, fixed memory per group."""
    return flow.daily_vehicles_approx(_history(spark, tables_dir), "road_id")


# --- speed -------------------------------------------------------------------------------


def road_daily_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed and passes per road per day."""
    return flow.daily_mean_speed(_history(spark, tables_dir), "road_id")


def checkpoint_daily_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed and passes per checkpoint per day."""
    return flow.daily_mean_speed(_history(spark, tables_dir), "card")


# --- forecast -----------------------------------------------------------------------------


def checkpoint_flow_forecast(spark: SparkSession, tables_dir: str, day: date = FORECAST_DAY) -> DataFrame:
    """Expected passes of each checkpoint in each hour of ``day``, from the days before it."""
    return forecast.hourly_forecast(_history(spark, tables_dir), day)


# --- sliding windows ----------------------------------------------------------------------


def sliding_checkpoint_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passes per checkpoint in 5-minute windows sliding every minute."""
    return windows.sliding_count(_history(spark, tables_dir), "card", 300, 60)


def sliding_checkpoint_flow_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding checkpoint flow with zero rows for idle minutes of seen checkpoints.

    The series run to the latest window end, which is the last window
    holding the latest pass: taken from the greatest event time (a scalar
    over one column) rather than from the windows themselves.
    """
    passes = _history(spark, tables_dir)
    until = windows.last_window_end(passes, 300, 60)
    return windows.fill_idle_windows(windows.sliding_count(passes, "card", 300, 60), "card", 60, until)


def checkpoint_peak_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest 5-minute window per checkpoint and day."""
    return windows.peak_window_per_day(sliding_checkpoint_flow(spark, tables_dir), "card")


def road_speed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed and passes per road in 10-minute windows sliding every 10 seconds."""
    return windows.sliding_speed(_history(spark, tables_dir), "road_id", 600, 10)


def road_congestion_episodes(spark: SparkSession, tables_dir: str, threshold: float = 30.0) -> DataFrame:
    """Per road, the stretches of time in which its mean speed stayed below ``threshold``."""
    return episodes.slow_episodes(road_speed_windows(spark, tables_dir), threshold)


def checkpoint_outages(spark: SparkSession, tables_dir: str, min_silence: int = 21600) -> DataFrame:
    """Periods in which a checkpoint reported no vehicle for hours."""
    return episodes.silences(_history(spark, tables_dir), min_silence)


# --- routes ------------------------------------------------------------------------------


def _stops(spark, tables_dir) -> tuple[DataFrame, int]:
    """Stops, and the number of passes."""
    passes = _history(spark, tables_dir)
    total = passes.count()
    return routes.stops(passes, total), total


def plate_route_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plate and day, the checkpoints that it passed, in order."""
    return routes.daily_routes(_stops(spark, tables_dir)[0])


def checkpoint_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and pair of checkpoints, the trips between them and their median duration."""
    found, total = _stops(spark, tables_dir)
    return routes.travel_times(found, total=total)


def origin_destination_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys per day by the checkpoints where they began and ended, and how many vehicles made them."""
    found, total = _stops(spark, tables_dir)
    return routes.origins_and_destinations(found, total=total)


def checkpoint_reach_times(spark: SparkSession, tables_dir: str, starts: int = 10) -> DataFrame:
    """How soon every checkpoint can be reached from the busiest ones, by the usual times between checkpoints."""
    found, total = _stops(spark, tables_dir)
    links = network.links(routes.trips(found, total=total))
    return network.reach_times(links, network.busiest(_history(spark, tables_dir), starts), run_dir(spark, "checkpoint_reach_times"))


def cloned_plate_sightings(spark: SparkSession, tables_dir: str, max_speed: float = 200.0) -> DataFrame:
    """Stops too far from the plate's previous one for the time between: a cloned or misread plate."""
    found, total = _stops(spark, tables_dir)
    return routes.unreachable_stops(found, _dimension(spark, tables_dir), max_speed, total)


def watchlist_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles seen within a minute of a watched one at several checkpoints."""
    return companions.companions(_stops(spark, tables_dir)[0], _listed(spark, tables_dir))


# --- watchlist ------------------------------------------------------------------------------


def watchlist_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed pass of a plate on the current watchlist."""
    return watch.hits(_history(spark, tables_dir), _listed(spark, tables_dir)).select(*HISTORY_FIELDS)


def sighting_trails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed plate: its passes as JSON, newest first, and their span."""
    entries = watch.trail_entries(watchlist_hits(spark, tables_dir))
    return watch.trails(entries)


def misread_watchlist_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates read that are a listed one with a character misread, or in another spelling, and when they were seen."""
    return watch.near_plates(_history(spark, tables_dir), _listed(spark, tables_dir))


def watchlist_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed plate: sightings, checkpoints, first and last pass."""
    return watch.first_last_seen(_listed(spark, tables_dir), watchlist_hits(spark, tables_dir))


def located_watchlist_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits with the checkpoint's coordinates."""
    hit_rows = watchlist_hits(spark, tables_dir).select("car", "card", "camera_id", "road_id", "time", "speed")
    return lookup.locate(hit_rows, _dimension(spark, tables_dir), "keep")


# --- location and documents -----------------------------------------------------------------


def located_passes(spark: SparkSession, tables_dir: str, on_missing: str = "keep") -> DataFrame:
    """Every pass with its checkpoint's coordinates."""
    return lookup.locate(_history(spark, tables_dir), _dimension(spark, tables_dir), on_missing)


def located_passes_known_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located passes, leaving out passes at checkpoints without a location."""
    return located_passes(spark, tables_dir, "drop")


def unknown_checkpoint_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per checkpoint missing from the dimension: passes and time span."""
    return quality.unknown_checkpoint_passes(_history(spark, tables_dir), _dimension(spark, tables_dir))


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One located search document per plate and second."""
    return documents.search_documents(located_passes(spark, tables_dir), _history(spark, tables_dir).count())


def search_document_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document ids shared by passes that differ."""
    return documents.document_collisions(_history(spark, tables_dir))


def pseudonymised_search_documents(spark: SparkSession, tables_dir: str, salt: str = PLATE_SALT) -> DataFrame:
    """Search documents with plates (and ids) replaced by salted digests."""
    docs = search_documents(spark, tables_dir)
    digest = plate_digest("car", salt)
    return docs.withColumn("car", digest).withColumn("id", document_id("car", "time")).select(
        *documents.DOCUMENT_COLUMNS
    )


# --- encoding and pseudonyms ----------------------------------------------------------------


def encode_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pass as JSON text of its nine fields, with plate, card, time and arrival."""
    return _history(spark, tables_dir).select("car", "card", "time", "received_at", encode_pass().alias("payload"))


def pseudonymise_plates(spark: SparkSession, tables_dir: str, salt: str = PLATE_SALT) -> DataFrame:
    """The history with plates replaced by their salted digest."""
    history = _history(spark, tables_dir)
    return history.withColumn("car", plate_digest("car", salt)).select(*HISTORY_FIELDS)


def plate_hash_sql_function(spark: SparkSession, tables_dir: str, salt: str = PLATE_SALT) -> DataFrame:
    """Each distinct plate with its digest, computed by a session SQL function."""
    name = register_plate_hash(spark, salt, "plate_hash")
    plates = _history(spark, tables_dir).where(F.col("car").isNotNull()).select("car").distinct()
    return plates.select("car", F.call_function(name, F.col("car")).alias("plate_hash"))


def pseudonymise_plates_compat(spark: SparkSession, tables_dir: str, salt: str = PLATE_SALT) -> DataFrame:
    """Each distinct plate (null included) with its legacy-form digest."""
    plates = _history(spark, tables_dir).select("car").distinct()
    return plates.select("car", plate_digest_legacy("car", salt).alias("plate_hash"))


def pseudonymised_road_roster(spark: SparkSession, tables_dir: str, salt: str = PLATE_SALT) -> DataFrame:
    """Per road and day, the sorted set of plate digests."""
    visits = distinct_road_visits(spark, tables_dir)
    # Distinct plates give distinct digests, so the visits stay distinct.
    hashed = visits.select("day", "road_id", plate_digest("car", salt).alias("car"))
    roster = flow.vehicle_roster(hashed, "road_id")
    return roster.select("day", "road_id", F.col("cars").alias("car_hashes"), "vehicles")


# --- serving exports ---------------------------------------------------------------------------


def daily_flow_serving_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.daily_flow_keys(daily_checkpoint_flow(spark, tables_dir))


def sliding_flow_serving_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.sliding_flow_keys(sliding_checkpoint_flow(spark, tables_dir))


def road_vehicles_serving_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.road_vehicle_keys(road_vehicle_roster(spark, tables_dir))


def speed_window_serving_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.speed_window_hashes(road_speed_windows(spark, tables_dir))


def trail_serving_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.trail_lists(sighting_trails(spark, tables_dir))
