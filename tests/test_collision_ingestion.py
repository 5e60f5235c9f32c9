from datetime import date, datetime

import pytest

from riderisk import schemas
from riderisk.plans.ingestion import ingest_collisions
from riderisk.settings import BYTES_PER_TASK
from riderisk.sources import collision_store
from riderisk.sources.collision_export import load_collisions
from riderisk.sources.warehouse import read_table
from riderisk.storage.tables import overwrite_table
from tests import brute_force
from tests.deliveries import CRASH, collision_csv, write_files
from tests.support import (
    assert_rows,
    snapshot_data_files,
    frame,
    make_crashes,
    collect_sorted_rows,
    fetch_duckdb_rows,
)


def test_parses_headers_per_file_and_rejects_invalid_files_entirely(spark, tmp_path):
    alternate_formats = {"CRASH DATE": "2021-09-21", "CRASH TIME": "09:35:00"}
    # Synthetic test data: each of these files is deliberately malformed.
    invalid_files = {
        "resent/a.csv": b"",
        "no-id.csv": collision_csv([], headers=list(CRASH)[:-1]),
        "bad-date.csv": collision_csv([{}, {"CRASH DATE": "02/30/2021"}]),
        "bad-count.csv": collision_csv(
            [{}, {"NUMBER OF CYCLIST KILLED": "1.0", "LATITUDE": ""}]
        ),
        "short.csv": collision_csv([{"LATITUDE": "north"}]) + b"09/21/2021,9:35\n",
        "not-utf8.csv": collision_csv([{}]).replace(b"ELM", b"\xff"),
    }
    valid_files = {
        "a.csv": b"\xef\xbb\xbf" + collision_csv([{}, {"LONGITUDE": ""}]) + b"\n",
        "b.csv": collision_csv([alternate_formats], list(CRASH)[::-1], line_end="\r\n"),
        "header-only.csv": collision_csv([]),
    }
    tables = ingest_collisions(
        spark, write_files(tmp_path / "in", invalid_files | valid_files), str(tmp_path)
    )

    location = ("BROOKLYN", "07302", 40.75, -73.99, 'ELM "A" ST  ')
    expected_row = (1, date(2021, 9, 21), 34500, *location, 1, 0, "Unspecified", None)
    assert_rows(tables.clean.frame, [expected_row, expected_row])
    assert collect_sorted_rows(tables.raw.frame, "source_file") == [
        ("a.csv",),
        ("a.csv",),
        ("b.csv",),
    ]
    failures_df = read_table(spark, str(tmp_path), "collision_failures")
    assert collect_sorted_rows(failures_df, "source_file", "reason", "detail") == [
        ("a.csv", "missing_header", "EOFError: the file is empty"),
        ("bad-count.csv", "bad_value", "bad NUMBER OF CYCLIST KILLED: 1.0"),
        ("bad-date.csv", "bad_value", "bad CRASH DATE: 02/30/2021"),
        ("no-id.csv", "missing_header", "no column COLLISION_ID"),
        ("not-utf8.csv", "bad_value", "a record is not UTF-8"),
        ("short.csv", "field_count", "a record has 2 of 13 fields"),
    ]


def test_missing_file_fails_load_and_preserves_existing_tables(spark, tmp_path):
    existing_table = overwrite_table(
        make_crashes(spark, [{}]), str(tmp_path), "collisions_all"
    )
    listing = [(str(tmp_path / "gone.csv"), "gone.csv", 100)]
    files_df = frame(spark, "path string, source_file string, length long", listing)
    with pytest.raises(Exception, match="FileNotFoundError"):
        load_collisions(files_df, str(tmp_path))
    assert existing_table.rows == 1


def test_splits_large_export_with_multiline_fields(spark, tmp_path, set_limit):
    set_limit(BYTES_PER_TASK, 301)
    streets = {
        collision_id: 'a,"\r\n' * collision_id + "z" for collision_id in range(30)
    }
    export = collision_csv(
        {"COLLISION_ID": n, "ON STREET NAME": s} for n, s in streets.items()
    )
    tables = ingest_collisions(
        spark, write_files(tmp_path / "in", {"all.csv": export}), str(tmp_path)
    )
    assert collect_sorted_rows(tables.clean.frame, "collision_id", "on_street") == list(
        streets.items()
    )


@pytest.mark.parametrize("task_bytes", [BYTES_PER_TASK.default, 300_000])
def test_accepts_large_file_with_quote_in_unquoted_field(
    spark, tmp_path, set_limit, task_bytes
):
    set_limit(BYTES_PER_TASK, task_bytes)
    overrides = [
        {"VEHICLE TYPE CODE 1": "26_ BIKE"},
        *({"COLLISION_ID": n} for n in range(20_000)),
    ]
    export = collision_csv(overrides).replace(b"26_", b'26"')
    tables = ingest_collisions(
        spark, write_files(tmp_path / "in", {"all.csv": export}), str(tmp_path)
    )
    assert tables.clean.rows == len(overrides)
    assert_rows(tables.clean.frame, brute_force.parse_export_strict(export.decode()))


def test_ingested_sample_export_matches_reference_parser(spark, tmp_path, data_dir):
    csv_files = dict(
        fetch_duckdb_rows("SELECT file_name, csv_text FROM collision_files", data_dir)
    )
    source = write_files(
        tmp_path / "in", {name: text.encode() for name, text in csv_files.items()}
    )
    tables = ingest_collisions(spark, source, str(tmp_path))
    records = [
        record
        for text in csv_files.values()
        for record in brute_force.parse_export_strict(text)
    ]
    assert_rows(read_table(spark, str(tmp_path), "collisions_all"), records)
    assert_rows(
        tables.clean.frame, [record for record in records if None not in record[5:7]]
    )


def test_upserts_and_deletes_are_idempotent_and_order_independent(spark, tmp_path):
    def merge_and_collect(*updates: tuple) -> list[tuple]:
        rows = [
            {
                "collision_id": collision_id,
                "exported_at": datetime(2023, 4, day),
                **values,
            }
            for collision_id, day, values in updates
        ]
        collision_store.merge_updates(
            make_crashes(spark, rows, schemas.COLLISION_UPDATES_SCHEMA), path
        )
        return collect_sorted_rows(
            collision_store.read_store(spark, path), "collision_id", "borough", "change"
        )

    path = str(tmp_path)
    large_id = 1 << 22
    larger_id = 1 << 40
    initial_rows = [
        {"collision_id": n, "borough": "first"} for n in (1, 1, 2, large_id, larger_id)
    ]
    null_location_row = {"collision_id": 3, "latitude": None}
    collision_store.create_store(
        make_crashes(spark, [*initial_rows, null_location_row]), path
    )
    initial_files = snapshot_data_files(tmp_path)

    updates = [
        (2, 9, {}),
        (2, 9, {}),
        (2, 5, {"borough": "stale"}),
        (3, 5, {"borough": "placed"}),
    ]
    updates += [(large_id, 5, {"longitude": None}), (-4, 5, {"latitude": None})]
    expected = [(1, "first", "kept"), (2, None, "updated"), (3, "placed", "inserted")]
    expected += [(larger_id, "first", "kept")]
    assert merge_and_collect(*updates) == expected
    merged_files = snapshot_data_files(tmp_path)
    assert merge_and_collect(*updates) == expected
    assert (
        merge_and_collect(
            (large_id, 1, {"borough": "before removal"}), (2, 1, {"borough": "stale"})
        )
        == expected
    )
    assert initial_files < merged_files <= snapshot_data_files(tmp_path)
    assert fetch_duckdb_rows("SELECT count(*) FROM collision_revisions", tmp_path) == [
        (4,)
    ]
