from datetime import datetime

from pyspark.sql.types import StructType

from riderisk import schemas
from riderisk.queries import loading
from riderisk.sources import trip_master
from riderisk.sources.harmonize import FIELD_HEADERS, harmonize, summarize_header_drift
from riderisk.storage.scratch import stage
from tests.support import (
    assert_rows,
    snapshot_data_files,
    frame,
    make_trips,
    collect_sorted_rows,
    fetch_duckdb_rows,
)

CELLS = [" 1/2/2016 0:01 ", "2016-01-02 00:00:59.5", " Elm ", "72.0", "", "JC013"]
CELLS += [" 40.5 ", "-74", "NULL", None, "Subscriber"]


def make_landed_records(spark, *records: tuple):
    """Build landed records for one archive member from (record_no, header, cells) tuples."""
    return frame(
        spark,
        schemas.TRIP_RECORDS_SCHEMA,
        [("JC-1.zip", "201601.csv", *r) for r in records],
    )


def test_all_header_variants_produce_same_trip_in_master_schema(spark):
    header_variants = enumerate(zip(*FIELD_HEADERS.values()))
    trips = harmonize(
        make_landed_records(
            spark,
            *[(record_no, header, CELLS) for record_no, header in header_variants]
        )
    )
    assert trips.schema.toNullable() == StructType.fromDDL(schemas.TRIP_MASTER_SCHEMA)
    timestamps = (datetime(2016, 1, 2, 0, 1), datetime(2016, 1, 2, 0, 0, 59, 500000))
    expected = (
        "JC",
        "201601",
        *timestamps,
        " Elm ",
        "72",
        "",
        "JC013",
        40.5,
        -74.0,
        None,
        None,
    )
    assert [row[4:] for row in collect_sorted_rows(trips)] == [
        (*expected, "Subscriber", -0.5)
    ] * 3


def test_first_matching_header_alias_takes_precedence_even_if_value_is_null(spark):
    records = make_landed_records(
        spark,
        (1, ["member_casual", "usertype"], ["modern", "legacy"]),
        (2, ["member_casual", "User Type"], ["modern", None]),
        (3, [None, "USERTYPE"], ["nameless", "wrong case"]),
        (4, ["other", "usertype"], ["the cell is missing"]),
    )
    assert collect_sorted_rows(harmonize(records), "record_no", "member_casual") == [
        (1, "legacy"),
        *[(record_no, None) for record_no in (2, 3, 4)],
    ]


def test_record_without_month_is_harmonized_but_excluded_from_master(spark):
    undated = frame(
        spark,
        schemas.TRIP_RECORDS_SCHEMA,
        [("202101.zip", "202102.zip/a.csv", 1, [], [])],
    )
    assert collect_sorted_rows(harmonize(undated), "yyyymm") == [("unknown",)]
    assert trip_master.build_master_trips(undated).isEmpty()


def test_each_sample_record_gets_unique_ride_id(spark, data_dir):
    keys = fetch_duckdb_rows(
        "SELECT DISTINCT source_file, csv_path, record_no FROM trips_raw", data_dir
    )
    actual = collect_sorted_rows(loading.assign_ride_ids(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(keys)
    assert len({row[3] for row in actual}) == len(keys)


def test_header_drift_counts_distinct_records_and_reports_missing_fields(spark):
    modern_header = list(FIELD_HEADERS)
    drifted_header = [None, "starttime", *modern_header[:-3]]
    record_numbers = [1, 1, 63, 64, 65, 1 << 40, -1]
    records = make_landed_records(
        spark,
        (7, modern_header, []),
        *[(record_no, drifted_header, []) for record_no in record_numbers]
    )
    assert_rows(
        summarize_header_drift(records),
        [
            (",".join(modern_header), 1, 1, "", ""),
            (
                ",".join(drifted_header[1:]),
                1,
                6,
                "end_lat,end_lng,member_casual",
                "started_at",
            ),
        ],
    )


def test_merge_inserts_each_record_once_without_rewriting_files(spark, tmp_path):
    warehouse = str(tmp_path)
    existing_trips = make_trips(spark, [{}, {"region": "JC", "yyyymm": "201601"}])
    trip_master.overwrite_master(existing_trips, warehouse)
    files_before = snapshot_data_files(tmp_path)
    for record_numbers in ([1, 1, 2], [1, 2], [2, 3]):
        batch = make_landed_records(
            spark,
            *[(record_no, list(FIELD_HEADERS), CELLS) for record_no in record_numbers]
        )
        trips = stage(trip_master.build_deduplicated_master_trips(batch), "delivery")
        trip_master.merge_trips(trips, warehouse)

    assert collect_sorted_rows(
        trip_master.read_master(spark, warehouse), "yyyymm", "record_no"
    ) == [
        *[("201601", record_no) for record_no in (None, 1, 2, 3)],
        ("202106", None),
    ]
    assert files_before < snapshot_data_files(tmp_path)
