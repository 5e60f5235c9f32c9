"""Tests for the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from riderisk.analyses import routes, stations
from riderisk.catalog import discover_named_queries
from riderisk.settings import BROADCAST_BYTES, ROWS_PER_TASK
from riderisk.sources.trip_master import build_deduplicated_master_trips
from riderisk.sources.warehouse import read_crashes, read_table, read_trips


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan: str) -> set[str]:
    return set(re.findall(r"Exchange hashpartitioning\((\w+)", plan))


@pytest.mark.parametrize(
    ("score", "keys"),
    [
        (stations.safety_index, {"name"}),
        (routes.route_network, {"latitude", "position"}),
    ],
)
def test_spatial_join_uses_broadcast_hash_join_and_shuffles_only_aggregates(
    spark, data_dir, plan_of, score, keys
):
    plan = plan_of(score(read_trips(spark, data_dir), read_crashes(spark, data_dir)))
    assert "BroadcastHashJoin" in plan and not re.search(
        "NestedLoop|Cartesian|Python|Arrow", plan
    )
    assert shuffle_keys(plan) == keys


def test_stations_above_size_threshold_are_not_broadcast(
    spark, data_dir, plan_of, set_limit
):
    query = discover_named_queries()["trip_risk_scores"]
    assert not shuffle_keys(plan_of(query.run(spark, data_dir)))
    set_limit(BROADCAST_BYTES, 1000)
    plan = plan_of(query.run(spark, data_dir))
    assert "Broadcast" not in plan and "_salt" not in plan
    set_limit(ROWS_PER_TASK, 1000)
    assert "_salt" in plan_of(query.run(spark, data_dir))


def test_scan_prunes_columns_and_pushes_down_region_filter(spark, data_dir, plan_of):
    plan = plan_of(discover_named_queries()["hourly_demand"].run(spark, data_dir))
    assert "EqualTo(region,NYC)" in plan
    assert "ReadSchema: struct<region:string,started_at:timestamp_ntz>" in plan


def test_harmonize_trips_avoids_shuffles_and_python_udfs(spark, data_dir, plan_of):
    plan = plan_of(discover_named_queries()["harmonize_trips"].run(spark, data_dir))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_trip_deduplication_shuffles_once(spark, data_dir, plan_of):
    plan = plan_of(
        build_deduplicated_master_trips(read_table(spark, data_dir, "trips_raw"))
    )
    assert plan.count("Exchange") == 1 and shuffle_keys(plan) == {"region"}


def test_harmonize_trips_codegen_stays_below_jit_method_size_limit(
    spark, data_dir, plan_of
):
    code = plan_of(
        discover_named_queries()["harmonize_trips"].run(spark, data_dir), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


@pytest.mark.parametrize(
    "name",
    ["contributing_factors", "collision_quality", "duration_density", "trip_quality"],
)
def test_totals_and_details_use_single_scan(spark, data_dir, plan_of, name):
    assert (
        plan_of(discover_named_queries()[name].run(spark, data_dir)).count("FileScan")
        == 1
    )
