"""Physical plans: lookups broadcast, no Python in any job, pruned scans."""

import pytest

from roadwatch.plans import dimensions, history, streams, topic

JOBS = [
    (history, n) for n in [
        "daily_checkpoint_flow", "daily_checkpoint_flow_local", "busiest_checkpoints_daily",
        "located_daily_checkpoint_flow", "distinct_road_visits", "road_vehicle_roster", "daily_road_vehicles",
        "daily_road_vehicles_approx", "road_daily_speed", "checkpoint_daily_speed", "sliding_checkpoint_flow",
        "sliding_checkpoint_flow_filled", "checkpoint_peak_window", "road_speed_windows", "watchlist_hits",
        "sighting_trails", "watchlist_first_last_seen", "located_watchlist_sightings", "located_passes",
        "unknown_checkpoint_passes", "search_documents", "search_document_collisions",
        "pseudonymised_search_documents", "encode_passes", "pseudonymise_plates", "plate_hash_sql_function",
        "pseudonymise_plates_compat", "pseudonymised_road_roster", "daily_flow_serving_keys",
        "sliding_flow_serving_keys", "road_vehicles_serving_keys", "speed_window_serving_hashes",
        "trail_serving_lists", "plate_route_daily", "checkpoint_travel_times", "cloned_plate_sightings",
        "watchlist_companions", "road_congestion_episodes", "checkpoint_outages",
    ]
] + [(topic, n) for n in [
    "decode_pass_messages", "pass_message_rejects", "redelivered_messages", "late_arrival_profile",
    "live_daily_flow_keys",
]] + [(streams, n) for n in [
    "daily_checkpoint_flow_watermarked", "daily_road_vehicles_watermarked",
]] + [(dimensions, n) for n in [
    "checkpoint_dimension_load", "checkpoint_dimension_as_of", "checkpoint_line_rejects",
    "watchlist_snapshot", "watchlist_intervals",
]]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_in_plan(spark, root, module, name):
    text = plan(getattr(module, name)(spark, f"{root}/sf0.01"))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert op not in text, name


@pytest.mark.parametrize("name", ["located_passes", "watchlist_hits", "located_watchlist_sightings"])
def test_lookups_broadcast(spark, root, name):
    text = plan(getattr(history, name)(spark, f"{root}/sf0.01"))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "SortMergeJoin" not in text


def test_scan_reads_only_needed_columns(spark, root):
    df = history.daily_checkpoint_flow(spark, f"{root}/sf0.01")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<card:bigint,time:bigint>" in text
