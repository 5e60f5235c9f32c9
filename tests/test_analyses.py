"""Edge case tests for each analysis, with hand-computed expected values."""

from datetime import date, datetime

import pytest

from riderisk.analyses import crashes, demand, exposure, quality, routes, stations
from tests.support import (
    assert_rows,
    frame,
    make_crashes,
    make_trips,
    collect_sorted_rows,
)

TIME_SLOTS_SCHEMA = "hr int, trip_count long, crash_count long, severity_rate double"


def test_safety_index_counts_crash_in_every_matching_station_bounding_box(spark):
    latitudes = {
        "A": [40.75, 40.75, 40.75, None],
        "B": [40.751] * 2,
        "": [40.8],
        None: [40.75],
    }
    starts = [(name, lat) for name in latitudes for lat in latitudes[name]] + [
        ("Lost", None)
    ]
    trips_df = make_trips(
        spark, [{"start_station_name": name, "start_lat": lat} for name, lat in starts]
    )
    corner_crash = {"latitude": 40.7486, "longitude": -73.9914, "cyclist_injured": None}
    crash_rows = [
        {
            "latitude": 40.7505,
            "longitude": -73.9905,
            "cyclist_injured": 1,
            "zip_code": "10001",
        },
        {
            **corner_crash,
            "cyclist_killed": 1,
            "borough": "MANHATTAN",
            "zip_code": "10002",
        },
        {"latitude": 40.76, "cyclist_injured": 2, "borough": "BRONX"},
    ]
    assert_rows(
        stations.safety_index(trips_df, make_crashes(spark, crash_rows)).drop("lng"),
        [
            ("A", 40.75, 4, "MANHATTAN", "10001", 2, 1, 1, 32500.0),
            ("B", 40.751, 2, None, "10001", 1, 1, 0, 15000.0),
            ("", 40.8, 1, None, None, 0, 0, 0, 0.0),
            ("Lost", None, 1, None, None, 0, 0, 0, 0.0),
        ],
    )


def test_previous_risk_is_null_after_year_without_trips(spark):
    start_times = [datetime(year, 1, 1) for year in (2018, 2019, 2021)] + [None]
    trips_df = make_trips(spark, [{"started_at": start} for start in start_times])
    crash_dates = [date(2018, 5, 5), date(2020, 5, 5), None]
    crashes_df = make_crashes(
        spark, [{"crash_date": day, "cyclist_injured": 1} for day in crash_dates]
    )
    risk_df = stations.yearly_risk(trips_df, crashes_df).select(
        "yr", "risk_index", "previous_risk_index"
    )
    assert_rows(
        risk_df, [(2018, 30000.0, None), (2019, 0.0, 30000.0), (2021, 0.0, None)]
    )


def test_nearest_station_breaks_ties_by_name(spark):
    trips_df = make_trips(spark, [{"start_station_name": name} for name in ("a", "Z")])
    crashes_df = make_crashes(spark, [{"cyclist_injured": 1}, {"cyclist_killed": 1}])
    liabilities_df = stations.nearest_station_liability(trips_df, crashes_df)
    assert_rows(liabilities_df, [("Z", 2, 1, 1, 535_000), ("a", 0, 0, 0, 0)])


@pytest.mark.parametrize("score", [routes.route_network, routes.all_route_risk])
def test_route_risk_handles_round_trips_and_null_coordinates(spark, score):
    base_trip = {
        "start_lat": 40.75,
        "start_lng": -74.0,
        "end_lat": 40.78,
        "end_lng": -73.96,
    }
    trips = [base_trip] * 10 + [{**base_trip, "start_lat": None}]
    trips += [
        {**base_trip, "end_station_name": "A", "end_lat": 40.75, "end_lng": -74.0}
    ] * 5
    trips += [{**base_trip, "end_station_name": "no start", "start_lng": None}]
    trips += [{**base_trip, "end_station_name": "no end", "end_lng": None}]
    trips += [{**base_trip, "end_station_name": "no volume", "end_lat": None}]
    corner_crashes = [
        {"latitude": 40.75, "longitude": -74.0},
        {"latitude": 40.75, "longitude": -73.96},
    ]
    scored_df = score(
        make_trips(spark, trips),
        make_crashes(spark, [*corner_crashes, {"latitude": 40.7499}]),
    )
    assert_rows(
        scored_df.select(
            "target", "volume", "path_accidents", "dist_deg", "risk_ratio"
        ),
        [
            ("B", 10, 2, 0.05, 4000.0),
            ("A", 5, 1, 0.0001, 2_000_000.0),
            ("no start", 1, 1, None, None),
            ("no end", 1, 0, None, None),
        ],
    )


def test_map_bounds_are_exclusive(spark):
    endpoints = [(lat, -74.0, 40.7, -74.0) for lat in (40.6, 40.600001, 40.9, None)]
    routes_df = frame(
        spark, "s_lat double, s_lng double, e_lat double, e_lng double", endpoints
    )
    assert collect_sorted_rows(routes.filter_to_map_bounds(routes_df), "s_lat") == [
        (40.600001,)
    ]


def test_baselines_include_months_where_segment_has_no_trips(spark):
    july_trip = {"started_at": datetime(2021, 7, 1)}
    trips_df = make_trips(
        spark, [{}] * 4 + [july_trip] * 2 + [{"member_casual": None}] * 2
    )
    assert_rows(demand.segment_baselines(trips_df), [("Member", 3.0), ("Casual", 1.0)])


def test_top_start_stations_breaks_ties_by_code_point(spark):
    names = ["b", "é", "B", " ", "", None, "z", "z"]
    trips_df = make_trips(spark, [{"start_station_name": name} for name in names])
    assert [row[0] for row in demand.top_start_stations(trips_df, 4).collect()] == [
        "z",
        " ",
        "B",
        "b",
    ]


def test_trips_with_same_value_in_different_columns_are_not_duplicates(spark):
    trips = [
        {"start_station_id": "7"},
        {"end_station_id": "7"},
        {"end_station_id": "7"},
    ]
    trips += [
        {"start_lat": 0.0},
        {"start_lat": -0.0},
        {"started_at": datetime(2022, 1, 1)},
    ]
    trips += [{"ended_at": None, "end_station_name": ""}]
    quality_df = quality.trip_quality(make_trips(spark, trips))
    assert_rows(quality_df, [("NYC", "202106", 7, 1, 1, 1, 2, 1, 2)])


def test_vehicle_groups_and_days_must_exceed_crash_count_threshold(spark):
    crashes_df = make_crashes(
        spark, [{"vehicle_1": "Bus"}] * 100 + [{"vehicle_1": "SUV"}] * 101
    )
    assert_rows(crashes.vehicle_lethality(crashes_df), [("SUV / Wagon", 101, 0, 0.0)])
    null_date_rows = [
        {"crash_date": None, "cyclist_injured": injured}
        for injured in (3, None, 0, 0, 0, 0)
    ]
    rates_df = crashes.daily_injury_rate(make_crashes(spark, [{}] * 5 + null_date_rows))
    assert_rows(rates_df, [(None, "Weekday", 0.5)])


def test_contributing_factor_share_is_relative_to_all_injuries(spark):
    injuries_by_factor = {"Speeding": 2, "Unspecified": 5, None: 3, "": None}
    crashes_df = make_crashes(
        spark,
        [{"factor_1": f, "cyclist_injured": n} for f, n in injuries_by_factor.items()],
    )
    assert_rows(
        crashes.contributing_factors(crashes_df),
        [("Speeding", 2, 20.0), ("", None, None)],
    )
    assert_rows(
        crashes.contributing_factors(crashes_df, count=1), [("Speeding", 2, 20.0)]
    )


def test_casualty_matrix_zero_fills_empty_cells_and_preserves_nulls(spark):
    counts = [(1, None), (0, 2), (0, 2), (0, 0)]
    crashes_df = make_crashes(
        spark, [{"cyclist_killed": k, "cyclist_injured": i} for k, i in counts]
    )
    expected = [(1, None, 1), (1, 2, 0), (0, None, 0), (0, 2, 2)]
    assert_rows(crashes.casualty_matrix(crashes_df), expected)


def test_night_includes_hours_19_through_5(spark):
    slots_df = frame(
        spark,
        TIME_SLOTS_SCHEMA,
        [(5, 1, 3, 3.0), (19, 2, 5, 5.0), (6, 3, 7, 0.0), (18, 4, 9, 2.0)],
    )
    t_stat = 3 / 2**0.5
    expected = (
        4,
        1.0,
        0.0,
        2.0,
        1.0,
        1.0,
        t_stat,
        2.0,
        1 - t_stat / (2 + t_stat**2) ** 0.5,
    )
    assert_rows(exposure.actuarial_statistics(slots_df), [expected])


def test_undefined_statistics_are_null(spark):
    slots_df = frame(
        spark,
        TIME_SLOTS_SCHEMA,
        [(hour, 5, 1 + hour, 0.1) for hour in (1, 2, 3, 11, 12)],
    )
    assert_rows(exposure.actuarial_statistics(slots_df), [(5, *[None] * 8)])
    assert_rows(exposure.actuarial_statistics(slots_df.limit(0)), [(0, *[None] * 8)])
