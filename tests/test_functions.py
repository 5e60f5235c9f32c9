import itertools
import math
from datetime import date, datetime

import pytest

from riderisk.functions import (
    categories,
    csv_fields,
    geo,
    origin,
    parsing,
    significance,
    wallclock,
)
from tests import brute_force
from tests.support import assert_rows, frame, collect_sorted_rows


def assert_expression_results(spark, expression, cases: dict) -> None:
    """Assert that ``expression`` maps each ``text`` input in ``cases`` to its expected value."""
    input_df = frame(spark, "text string", [(text,) for text in cases])
    assert dict(collect_sorted_rows(input_df.select("text", expression))) == cases


def test_parse_time_accepts_only_supported_formats(spark):
    valid = {
        "1/2/2015 0:01": datetime(2015, 1, 2, 0, 1),
        "01/02/2015 00:01:05": datetime(2015, 1, 2, 0, 1, 5),
        "2019-01-02 00:11:47.4010": datetime(2019, 1, 2, 0, 11, 47, 401000),
        "2021-5-2T8:0": datetime(2021, 5, 2, 8),
        "2021-05-02": datetime(2021, 5, 2),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
    }
    out_of_range = [
        "2/30/2015 0:01",
        "13/1/2015 0:01",
        "2021-05-02 24:00",
        "0000-01-01",
    ]
    too_short = ["2019", "2019-01", "1/2/2015", "2021-05-02 08", ""]
    too_long = ["2021-05-02 08:00Z", "2021-05-02\n", "1/2/2015 0:01:05.5"]
    invalid = dict.fromkeys([*out_of_range, *too_short, *too_long, "now", None])
    assert_expression_results(spark, parsing.parse_time("text"), valid | invalid)


def test_parses_dates_and_times_of_day(spark):
    day = date(2021, 9, 21)
    dates = {
        "09/21/2021": day,
        "2021-09-21": day,
        "02/30/2021": None,
        "2021": None,
        None: None,
    }
    assert_expression_results(spark, parsing.parse_date("text"), dates)
    times = {
        "9:35": 34500,
        "23:59:59": 86399,
        "0:00": 0,
        "24:00": None,
        "9:60": None,
        "9": None,
    }
    assert_expression_results(spark, parsing.parse_second_of_day("text"), times)


def test_numeric_parsers_reject_malformed_and_non_finite_values(spark):
    decimals = {"-73.99": -73.99, "40": 40.0, ".5": 0.5, "+1.": 1.0, "4e1": 40.0}
    invalid = dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1f", "0x1p3", "40,7", "NULL", "", None]
    )
    assert_expression_results(spark, parsing.parse_decimal("text"), decimals | invalid)
    integers = {"7": 7, "-007": -7, "1.0": None, "two": None, "3000000000": None}
    assert_expression_results(spark, parsing.parse_integer("text"), integers)


def test_clean_station_id_strips_one_trailing_point_zero(spark):
    unchanged = {text: text for text in ["5329.03", "72.00", "JC013", "72.0\n", None]}
    assert_expression_results(
        spark,
        parsing.clean_station_id("text"),
        {"72.0": "72", "7.0.0": "7.0"} | unchanged,
    )


def test_split_fields_matches_csv_module_on_short_records(spark):
    records = [
        "".join(chars) for n in range(8) for chars in itertools.product('é,"', repeat=n)
    ]
    expected = {
        record: brute_force.parse_csv_line(record)
        for record in [*records, r'\N, "a",$1']
    }
    assert_expression_results(spark, csv_fields.split_fields("text"), expected)
    assert_expression_results(
        spark, csv_fields.field_count("text"), {r: len(f) for r, f in expected.items()}
    )


def test_split_fields_preserves_very_long_quoted_field(spark):
    record = '"' + 'a,""b' * 50_000 + '",end'
    assert_expression_results(
        spark, csv_fields.split_fields("text"), {record: ['a,"b' * 50_000, "end"]}
    )


def test_rider_types_ignore_case_but_not_whitespace(spark):
    types = ["SUBSCRIBER", "member", "Customer", " member", None]
    segments = ["Member", "Member", "Casual", "Casual", "Casual"]
    classes = ["Annual Member", "Annual Member", "Casual Rider", "Other", "Other"]
    assert_expression_results(
        spark, categories.rider_segment("text"), dict(zip(types, segments))
    )
    assert_expression_results(
        spark, categories.rider_class("text"), dict(zip(types, classes))
    )


def test_vehicle_and_borough_mappings_require_exact_match(spark):
    vehicles = {
        "TAXI": "Taxi / Uber",
        "Taxi": "Other",
        "BUS": "Bus / Heavy",
        "Sedan ": "Other",
    }
    assert_expression_results(spark, categories.vehicle_group("text"), vehicles)
    boroughs = {"MANHATTAN": 1, "BRONX": 4, "Bronx": 0, "STATEN ISLAND": 0}
    assert_expression_results(spark, categories.borough_code("text"), boroughs)


def test_extracts_region_and_month_from_file_paths(spark):
    assert_expression_results(
        spark,
        origin.extract_region("text"),
        {"JC-1.zip": "JC", "jc-1.zip": "NYC", "": "NYC"},
    )
    months = {
        "2016-trips/201604-1.csv": "201604",
        "201901.zip/201902.ZIP/20190399.csv": "201903",
        "201901.zip/leftovers.csv": "unknown",
        "199901.csv": "unknown",
    }
    assert_expression_results(spark, origin.extract_member_month("text"), months)


def test_ride_ids_are_unique_when_concatenated_source_keys_collide(spark):
    source_keys = [("a:b", "c", 1), ("a", "b:c", 1), ("a", "b:c", 2)]
    records = frame(
        spark, "source_file string, csv_path string, record_no long", source_keys
    )
    assert records.select(origin.ride_id()).distinct().count() == 3


def test_durations_preserve_fractional_seconds_and_ignore_dst(spark):
    intervals = [
        (
            1,
            datetime(2021, 1, 1, 0, 0, 0, 900000),
            datetime(2021, 1, 1, 0, 0, 1, 100000),
        ),
        (2, datetime(2021, 3, 14, 1, 30), datetime(2021, 3, 14, 2, 30)),
        (
            3,
            datetime(1970, 1, 1, 0, 0, 0, 500000),
            datetime(1969, 12, 31, 23, 59, 59, 500000),
        ),
        (4, datetime(2021, 1, 1), None),
    ]
    result = frame(spark, "id int, a timestamp_ntz, b timestamp_ntz", intervals).select(
        "id",
        wallclock.elapsed_seconds("a", "b"),
        wallclock.whole_seconds_between("a", "b"),
    )
    assert_rows(
        result, [(1, 0.2, 1), (2, 3600.0, 3600), (3, -1.0, -1), (4, None, None)]
    )


def test_great_circle_distance_and_mercator_projection(spark):
    result = spark.range(1).select(
        geo.great_circle_km("0D", "0D", "0D", "90D"),
        geo.mercator_x("180D"),
        geo.mercator_y("45D"),
    )
    assert_rows(result, [(6371 * math.pi / 2, 20037508.342789244, 5621521.486192066)])
    assert collect_sorted_rows(spark.range(1).select(geo.mercator_y("0D"))) == [(0.0,)]


def _t_tail_even_dof(t: float, dof: int) -> float:
    """Return the two-sided t-test p-value for even ``dof``, summing the series tail to avoid cancellation."""
    x, term, total = dof / (dof + t * t), 1.0, 0.0
    for k in range(1, 200_000):
        term *= x * (2 * k - 1) / (2 * k)
        total += term if k >= dof // 2 else 0
    return total * abs(t) / math.sqrt(dof + t * t)


def test_p_values_retain_relative_accuracy_in_extreme_tails(spark):
    cases = {(1.0, 1.0): 0.5, (0.0, 7.5): 1.0, (1e9, 1.0): 2 / math.pi / 1e9}
    for t, dof in [(2.0, 2), (-2.5, 10), (1.0, 166), (12.0, 166), (80.0, 166)]:
        cases[t, float(dof)] = _t_tail_even_dof(t, dof)
    input_df = frame(spark, "t double, dof double", cases)
    for t, dof, p_value in collect_sorted_rows(
        input_df.select("*", significance.t_test_p_value("t", "dof"))
    ):
        assert p_value == pytest.approx(cases[t, dof], rel=1e-10, abs=0)


def test_correlation_p_value_edge_cases(spark):
    cases = [(1, 1.0, 5, 0.0), (2, -0.5, 4, 0.5), (3, 1.0, 2, None), (4, None, 9, None)]
    input_df = frame(spark, "id int, r double, n int", [case[:3] for case in cases])
    assert_rows(input_df.select("*", significance.correlation_p_value("r", "n")), cases)
