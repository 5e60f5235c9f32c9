"""Tests for quantiles, histograms, densities, hexbins, sampling and approximate aggregates."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from riderisk.analyses import estimates, rides
from riderisk.operators.bootstrap import bootstrap_mean
from riderisk.operators.quantiles import exact_quantiles, table_quantile
from riderisk.operators.sampling import sample_rows
from riderisk.queries import rides as ride_queries
from riderisk.queries.rides import TRIP_DISTANCE_SQL, TRIP_MINUTES_SQL, WEB_MERCATOR_SQL
from riderisk.settings import ROWS_PER_TASK
from riderisk.storage.tables import Table
from tests import brute_force
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_rows,
    frame,
    make_trips,
    collect_sorted_rows,
    fetch_duckdb_rows,
)


def make_trips_with_durations(spark, *seconds):
    return make_trips(
        spark, [{"ended_at": NOON + timedelta(seconds=s)} for s in seconds]
    )


def sorted_groups(rows: list[tuple]) -> dict[tuple, list]:
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def assert_near_rank(
    values: list[float], estimate: float, probability: float, relative_error: float
) -> None:
    min_rank = bisect_left(values, estimate - 1e-9) + 1
    max_rank = bisect_right(values, estimate + 1e-9)
    tolerance = relative_error * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= probability * len(values) <= max_rank + tolerance
    )


@pytest.mark.parametrize("rows_per_task", [ROWS_PER_TASK.default, 20])
def test_exact_quantiles_handle_skew_duplicates_and_outliers(
    spark, set_limit, rows_per_task
):
    set_limit(ROWS_PER_TASK, rows_per_task)
    rand = random.Random(1).random
    groups = {
        "spread": [10 * rand() for _ in range(500)],
        "crowded": [5 + rand() / 1e6 for _ in range(500)] + [1.0],
        "repeated": [3.0] * 300 + [4.0] * 300,
        "outside": [1e6 * (rand() - 0.5) for _ in range(200)],
        "single": [7.0],
    }
    probabilities = [0.0, 0.01, 0.5, 0.875, 1.0]
    values_df = frame(
        spark, "key string, value double", [(k, v) for k in groups for v in groups[k]]
    )
    expected = [
        (k, len(v), p, float(np.quantile(v, p)))
        for k, v in groups.items()
        for p in probabilities
    ]
    assert_rows(exact_quantiles(values_df, probabilities, 0.0, 10.0), expected, 1e-13)


@pytest.mark.parametrize("rows_per_task", [ROWS_PER_TASK.default, 2])
def test_table_quantile_skips_nulls(spark, set_limit, rows_per_task):
    set_limit(ROWS_PER_TASK, rows_per_task)
    table = Table(
        frame(spark, "a double, b double", [(1.0,), (None,), (2.0,), (4.0,), (9.0,)])
    )
    assert table_quantile(table, "a", 0.5) == 3.0
    assert table_quantile(table, "b", 0.5) is None


def test_with_minutes_keeps_rides_strictly_between_one_minute_and_one_hour(spark):
    trips = make_trips_with_durations(spark, -300, 60, 60.9, 61, 3599.9, 3600)
    assert collect_sorted_rows(rides.with_minutes(trips), "seconds") == [(61,), (3599,)]


def test_histogram_assigns_boundary_values_to_upper_bin(spark):
    counts = rides.duration_counts(
        make_trips_with_durations(spark, 100, 106, 107, 107, 520)
    )
    bins = collect_sorted_rows(rides.duration_histogram(counts), "bin", "rides")
    assert len(bins) == 60
    assert [row for row in bins if row[1]] == [(1, 2), (2, 2), (60, 1)]


def test_equal_durations_have_a_histogram_but_no_density(spark):
    counts = rides.duration_counts(make_trips_with_durations(spark, 600, 600))
    assert_rows(
        rides.duration_histogram(counts).filter("rides > 0"),
        [(31, 10.0, 10 + 1 / 60, 2)],
    )
    assert rides.duration_density(counts).isEmpty()


def test_single_valid_trip_yields_one_letter_value_level_and_one_hexbin(spark):
    trips = make_trips(
        spark, [{}, {"start_lat": 0.0, "start_lng": 0.0}, {"start_lng": None}]
    )
    [(segment, level, n, lower, median, upper)] = collect_sorted_rows(
        rides.distance_letter_values(trips)
    )
    assert (segment, level, n) == ("Member", 1, 1) and lower == median == upper
    assert collect_sorted_rows(
        rides.pickup_hexbins(trips), "hex_col", "hex_row", "pickups"
    ) == [(0, 0, 1)]


def test_fixed_size_sample_is_exact_uniform_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("string(id) AS key", "id")
    sampled = collect_sorted_rows(sample_rows(df, "key", 2_000), "id")
    assert len(set(sampled)) == len(sampled) == 2_000
    assert sampled == collect_sorted_rows(
        sample_rows(df.repartition(7), "key", 2_000), "id"
    )
    decile_counts = Counter(row_id // 2_000 for (row_id,) in sampled)
    assert all(
        abs(decile_counts[decile] - 200) < 5 * math.sqrt(200) for decile in range(10)
    )


def test_sample_larger_than_population_returns_all_trips(spark, data_dir):
    assert_matches_sql(
        ride_queries.sample_rows(spark, data_dir), WEB_MERCATOR_SQL, data_dir
    )


def test_fractional_samples_match_source_values_and_expected_size(spark, data_dir):
    samples = collect_sorted_rows(ride_queries.sample_fraction(spark, data_dir))
    populations = {
        "duration": (TRIP_MINUTES_SQL, 0.01),
        "distance": (TRIP_DISTANCE_SQL, 0.05),
    }
    for name, (sql, fraction) in populations.items():
        measures = {row[0]: row[-1] for row in fetch_duckdb_rows(sql, data_dir)}
        sampled = {
            ride_id: measure
            for sample_name, ride_id, measure in samples
            if sample_name == name
        }
        assert sampled == pytest.approx(
            {ride_id: measures[ride_id] for ride_id in sampled}
        )
        expected_size = fraction * len(measures)
        assert abs(len(sampled) - expected_size) <= 5 * math.sqrt(expected_size) + 1


def test_bootstrap_intervals_match_exact_resampling_distribution(spark):
    rows = (
        [("rare", 1)] * 4
        + [("rare", 0)] * 396
        + [("rare", None), (None, 3), ("single", 2)]
    )
    df = frame(spark, "borough string, hurt int", rows)
    actual = collect_sorted_rows(bootstrap_mean(df, "borough", "hurt"))
    # The number of ones in a resample of the "rare" group is binomial, with a 95% interval of [1, 8].
    assert actual[0][:3] == ("rare", 400, 0.01)
    assert actual[0][3:] == pytest.approx((1 / 400, 8 / 400), abs=1.01 / 400)
    assert actual[1] == ("single", 1, 2.0, 2.0, 2.0)
    assert actual == collect_sorted_rows(
        bootstrap_mean(df.repartition(5), "borough", "hurt")
    )


def test_approx_distance_quantiles_are_within_rank_error(spark, data_dir):
    columns = "year(started_at), user_type, distance_km"
    groups = sorted_groups(
        fetch_duckdb_rows(
            f"SELECT {columns} FROM ({TRIP_DISTANCE_SQL}) NATURAL JOIN trips", data_dir
        )
    )
    actual = collect_sorted_rows(
        ride_queries.approx_distance_quantiles(spark, data_dir)
    )
    assert len(actual) == 7 * len(groups)
    for year, segment, percent, n, distance in actual:
        assert n == len(groups[year, segment])
        assert_near_rank(groups[year, segment], distance, percent / 100, 0.001)


def test_approx_station_durations_are_within_rank_error(spark, data_dir):
    rides_sql = f"SELECT start_station_name, minutes FROM ({TRIP_MINUTES_SQL}) NATURAL JOIN trips"
    groups = sorted_groups(
        fetch_duckdb_rows(f"{rides_sql} WHERE start_station_name NOT NULL", data_dir)
    )
    actual = collect_sorted_rows(ride_queries.approx_station_durations(spark, data_dir))
    assert len(actual) == len(groups)
    for name, count, over_limit, median, p90 in actual:
        minutes = groups[(name,)]
        assert (count, over_limit) == (
            len(minutes),
            sum(value > 30 for value in minutes),
        )
        assert_near_rank(minutes, median, 0.5, 0.01)
        assert_near_rank(minutes, p90, 0.9, 0.01)


def test_approx_network_growth_is_within_five_percent(spark, data_dir):
    rides_sql = """SELECT region, date_trunc('month', started_at)::DATE AS month,
                          list([start_station_name, end_station_name])
                   FROM trips WHERE month NOT NULL GROUP BY ALL ORDER BY region, month"""
    actual = collect_sorted_rows(ride_queries.approx_network_growth(spark, data_dir))
    seen_routes = defaultdict(set)
    for row, (region, month, pairs) in zip(
        actual, fetch_duckdb_rows(rides_sql, data_dir), strict=True
    ):
        routes = {tuple(pair) for pair in pairs if None not in pair}
        seen_routes[region] |= routes
        exact_counts = (
            len({start for start, _ in pairs} - {None}),
            len(routes),
            len(seen_routes[region]),
        )
        assert row[:3] == (region, month, len(pairs))
        assert row[3:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def make_numbered_route_trips(spark, num_trips: int, route_expr: str):
    return spark.range(num_trips, numPartitions=3).selectExpr(
        f"'1:é' || ({route_expr}) AS start_station_name",
        "':🚲' AS end_station_name",
        *[
            f"1D AS {column}"
            for column in ("start_lat", "start_lng", "end_lat", "end_lng")
        ],
    )


def test_busiest_routes_finds_heavy_hitters_when_routes_exceed_sketch_capacity(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    trips = make_numbered_route_trips(
        spark, 400_000, "IF(id % 4 = 0, floor(sqrt(id / 4)), -id)"
    )
    volumes = Counter(f"1:é{math.isqrt(number)}" for number in range(100_000))
    max_error = 400_000 / 20_000
    actual = collect_sorted_rows(estimates.busiest_routes(trips, count=50))
    assert len({source for source, _, _ in actual}) == 50
    for source, target, estimate in actual:
        assert target == ":🚲" and abs(estimate - volumes[source]) <= max_error
        assert volumes[source] >= volumes.most_common(50)[-1][1] - 2 * max_error


def test_busiest_routes_falls_back_to_exact_counts_without_heavy_hitters(spark, caplog):
    actual = collect_sorted_rows(
        estimates.busiest_routes(
            make_numbered_route_trips(spark, 400_000, "id"), count=50
        )
    )
    assert len(set(actual)) == 50 and all(
        abs(estimate - 1) <= 20 for _, _, estimate in actual
    )
    assert "counting the busiest exactly" in caplog.text


def test_busiest_routes_skips_second_scan_when_all_routes_fit_in_sketch(spark, caplog):
    assert (
        estimates.busiest_routes(
            make_numbered_route_trips(spark, 900, "id % 7")
        ).count()
        == 7
    )
    assert "exactly" not in caplog.text


def test_estimates_are_exact_on_small_input_with_nulls_and_empty_names(spark):
    empty_name_trip = {
        "start_station_name": "",
        "ended_at": NOON + timedelta(minutes=45),
    }
    next_month = {"started_at": NOON + timedelta(days=30), "start_lat": None}
    incomplete_trips = [
        {**next_month, "start_station_name": None},
        {"started_at": None, "member_casual": None},
    ]
    trips = make_trips(
        spark, [{}, {"end_station_name": None}, empty_name_trip, *incomplete_trips]
    )

    durations = estimates.station_durations(trips)
    assert_rows(durations, [("A", 2, 0, 10.0, 10.0), ("", 1, 1, 45.0, 45.0)])
    assert_rows(estimates.busiest_routes(trips), [("A", "B", 2), ("", "B", 1)])
    growth = estimates.network_growth(trips).drop("region", "month")
    assert_rows(growth, [(3, 2, 2, 2), (1, 0, 0, 2)])
    km = brute_force.haversine_metres(40.75, -73.99, 40.76, -73.98) / 1000
    medians = estimates.distance_quantiles(trips, percents=[50])
    assert_rows(medians, [(2021, "Member", 50, 3, km), (None, "Casual", 50, 1, km)])


def test_samples_exclude_only_trips_with_invalid_required_fields(spark):
    zero_coords = {"start_lat": 0.0, "start_lng": 0.0}
    invalid_coords = [{"start_lat": 85.0}, {"start_lng": None}]
    trips = make_trips(spark, [{"ended_at": None}, zero_coords, *invalid_coords])
    assert collect_sorted_rows(
        rides.measure_samples(trips, 1.0, 1.0), "sample_name", "ride_id"
    ) == [
        ("distance", "ride-0"),
        *[("duration", f"ride-{number}") for number in (1, 2, 3)],
    ]
    [nyc_pickup, zero_coords_pickup] = collect_sorted_rows(rides.pickup_sample(trips))
    assert nyc_pickup[0] == "ride-0" and zero_coords_pickup == ("ride-1", 0.0, 0.0)
