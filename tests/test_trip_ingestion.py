import io
import zipfile
from collections import Counter

import pytest

from riderisk import schemas
from riderisk.plans.ingestion import ingest_trips, load_trip_files
from riderisk.queries import loading
from riderisk.settings import BYTES_PER_TASK
from riderisk.sources import archives, csv_pieces, trip_landing
from riderisk.sources.failures import read_failures
from riderisk.sources.warehouse import read_table
from riderisk.storage.listing import list_files
from tests import brute_force
from tests.deliveries import TRIP_HEADER, write_files, trip_csv, make_zip
from tests.support import assert_rows, frame, collect_sorted_rows, fetch_duckdb_rows

# Synthetic CSV member covering every kind of edge-case or malformed line.
MALFORMED_CSV = b"\r\n".join(
    [
        b'\xef\xbb\xbf"a",b,c',
        b'1,"two, ""2""",',
        b"",
        b"too,short",
        b"one,too,many,fields",
        b"bad,\xff\xfe,bytes",
        b'x,y,"unclosed, to the end',
        b"same,same,same\nsame,same,same",
        "no,line,énd".encode(),
    ]
)

# Synthetic archive with a member whose checksum fails only after it has been fully read.
CORRUPTED_ZIP = make_zip(
    {"202105.csv": trip_csv(40) + b"tail", "202106.csv": trip_csv(1)}, 0
).replace(b"tail", b"fail")

# Synthetic source files covering every layout; several are deliberately corrupt.
SOURCE_FILES = {
    "2020/2020-trips.zip": make_zip(
        {
            "202003.zip": make_zip(
                {"trips.csv": trip_csv(1), "202004 (é).CSV": MALFORMED_CSV}
            ),
            "again/202003.ZIP": make_zip(
                {"deep.zip": make_zip({"202004 (é).CSV": trip_csv(2)})}
            ),
            "broken.zip": b"not a zip",
            "202005-empty.csv": b"",
            "202005-header.csv": TRIP_HEADER,
            "__MACOSX/202003.csv": trip_csv(9),
            "x/._202003.csv": trip_csv(9),
            "notes.txt": b"",
        }
    ),
    "deep/er/JC-202102 50%.csv": trip_csv(3),
    "_cut.zip": make_zip({"202101.csv": trip_csv(5)})[:-30],
    "empty.zip": b"",
    "corrupted.zip": CORRUPTED_ZIP,
    "202107.ZIP": make_zip({"202107.csv": trip_csv(1)}),
    "index.zip.html": b"<html>",
}

EXPECTED_MANIFEST = [
    ("2020-trips.zip", "202003.zip/trips.csv", "NYC_unknown", 1),
    ("2020-trips.zip", "202003.zip/202004 (é).CSV", "NYC_202004", 5),
    ("2020-trips.zip", "again/202003.ZIP/deep.zip/202004 (é).CSV", "NYC_202004", 2),
    ("2020-trips.zip", "202005-header.csv", "NYC_202005", 0),
    ("JC-202102 50%.csv", "JC-202102 50%.csv", "JC_202102", 3),
    ("corrupted.zip", "202106.csv", "NYC_202106", 1),
]


def assert_warehouse_matches_files(
    spark, warehouse: str, files: dict[str, bytes]
) -> None:
    """Assert that the manifest, landed records and rejected lines match a pure-Python reference."""
    manifest, landed, rejected = [], [], []
    for name, content in files.items():
        for csv_path, table_name, csv_bytes in brute_force.members(name, content):
            valid, malformed = brute_force.classify_lines(csv_bytes)
            manifest += [(name, csv_path, table_name, len(valid))] if csv_bytes else []
            landed += [
                (name, csv_path, *record, *table_name.split("_")) for record in valid
            ]
            rejected += [(name, csv_path, *line) for line in malformed]
    assert_rows(
        trip_landing.read_manifest(spark, warehouse).drop("ingested_at"), manifest
    )
    assert_rows(trip_landing.read_landed(spark, warehouse), landed)
    assert_rows(
        read_table(spark, warehouse, "trips_rejected").drop("line_bytes"), rejected
    )


def test_lists_zip_and_csv_files_recursively_including_empty_files(spark, tmp_path):
    files = archives.filter_trip_files(
        list_files(spark, f"file://{write_files(tmp_path, SOURCE_FILES)}/")
    )
    expected = [
        (path.split("/")[-1], len(content)) for path, content in SOURCE_FILES.items()
    ]
    assert_rows(files.drop("path"), expected[:-2])


def test_valid_members_load_once_and_failed_members_stay_pending(
    spark, tmp_path, set_limit
):
    set_limit(BYTES_PER_TASK, 900)
    source = write_files(tmp_path / "in", SOURCE_FILES)
    warehouse = str(tmp_path / "warehouse")
    assert_rows(
        ingest_trips(spark, source, warehouse).drop("ingested_at"), EXPECTED_MANIFEST
    )
    assert collect_sorted_rows(
        read_failures(spark, warehouse), "source_file", "entry_path", "reason"
    ) == [
        ("2020-trips.zip", "202005-empty.csv", "empty_member"),
        ("2020-trips.zip", "broken.zip", "unreadable_zip"),
        ("_cut.zip", "", "unreadable_zip"),
        ("corrupted.zip", "202105.csv", "damaged_member"),
        ("empty.zip", "", "unreadable_zip"),
    ]

    write_files(tmp_path / "in", {"empty.zip": make_zip({"202108.csv": trip_csv(4)})})
    repaired_entry = ("empty.zip", "202108.csv", "NYC_202108", 4)
    assert_rows(
        ingest_trips(spark, source, warehouse).drop("ingested_at"),
        [*EXPECTED_MANIFEST, repaired_entry],
    )
    assert trip_landing.read_landed(spark, warehouse).count() == 16
    assert_rows(
        read_table(spark, warehouse, "trips_rejected").drop(*archives.MEMBER_KEY),
        [
            (4, "field_count", 3, 2, b"too,short"),
            (5, "field_count", 3, 4, b"one,too,many,fields"),
            (6, "encoding", 3, None, b"bad,\xff\xfe,bytes"),
        ],
    )


def test_members_split_across_tasks_preserve_line_numbers(
    spark, tmp_path, set_limit, monkeypatch
):
    set_limit(BYTES_PER_TASK, 19)
    monkeypatch.setattr(csv_pieces, "_BLOCK_BYTES", 5)
    monkeypatch.setattr(archives, "_IN_MEMORY_BYTES", 0)
    files = {
        "202101.csv": MALFORMED_CSV,
        "a.zip": make_zip({"b.zip": make_zip({"202102.csv": MALFORMED_CSV + b"\n"})}),
    }
    ingest_trips(spark, write_files(tmp_path / "in", files), str(tmp_path))
    assert_warehouse_matches_files(spark, str(tmp_path), files)


@pytest.mark.parametrize("multiline", [False, True])
def test_records_are_read_exactly_once_for_any_split_boundary(
    spark, tmp_path, multiline
):
    content = b'h,"i\n"\n1,2"\n\n"a\n""\nb",3\r\n4,"5"\n'
    split_sizes = range(1, len(content) + 1)
    input_dir = write_files(
        tmp_path, {str(split_size): content for split_size in split_sizes}
    )
    split_rows = [
        (
            split_size,
            f"{input_dir}/{split_size}",
            [],
            len(content),
            start,
            start + split_size,
        )
        for split_size in split_sizes
        for start in range(0, len(content), split_size)
    ]
    split_schema = (
        "path string, entries array<string>, size_bytes int, start int, stop int"
    )
    splits = frame(spark, f"length int, {split_schema}", split_rows)
    splits = csv_pieces.with_quote_state(splits) if multiline else splits
    blocks = csv_pieces.read_splits(splits, multiline=multiline)
    actual = {split_size: [] for split_size in split_sizes}
    for split_size, _, records in collect_sorted_rows(
        blocks, "length", "start", "records"
    ):
        actual[split_size] += filter(None, records)
    middle_records = [b'"a\n""\nb",3'] if multiline else [b'"a', b'""', b'b",3']
    expected = [*([] if multiline else [b'"']), b'1,2"', *middle_records, b'4,"5"']
    assert actual == dict.fromkeys(actual, expected)


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_archives_and_entries_with_duplicate_names_are_loaded_or_reported(
    spark, tmp_path
):
    zip_buffer = io.BytesIO(make_zip({"202103.csv": trip_csv(1)}))
    with zipfile.ZipFile(zip_buffer, "a") as archive:
        archive.writestr("202103.csv", trip_csv(5))
    files = {
        "2021/trips.zip": make_zip(
            {"202101.csv": trip_csv(1), "both.csv": trip_csv(2)}
        ),
        "2022/trips.zip": make_zip(
            {"202201.csv": trip_csv(3), "both.csv": trip_csv(4)}
        ),
        "twice.zip": zip_buffer.getvalue(),
    }
    manifest = ingest_trips(spark, write_files(tmp_path / "in", files), str(tmp_path))
    expected = [
        ("202101.csv", 1),
        ("202103.csv", 5),
        ("202201.csv", 3),
        ("both.csv", 2),
    ]
    assert collect_sorted_rows(manifest, "csv_path", "row_count") == expected
    assert collect_sorted_rows(
        read_failures(spark, str(tmp_path)), "path", "entry_path", "reason"
    ) == [
        (f"file:{tmp_path}/in/2022/trips.zip", "both.csv", "duplicate_name"),
        (f"file:{tmp_path}/in/twice.zip", "202103.csv", "duplicate_name"),
    ]


def test_storage_error_fails_load_instead_of_marking_file_corrupt(spark, tmp_path):
    files = frame(
        spark, "path string, source_file string", [(f"{tmp_path}/gone.zip", "gone.zip")]
    )
    with pytest.raises(Exception, match="StorageError"):
        load_trip_files(files, str(tmp_path))


def test_large_nested_zip_is_validated_when_read_in_place(spark, monkeypatch):
    monkeypatch.setattr(archives, "_IN_MEMORY_BYTES", 0)
    inner_zip = make_zip({"notes.txt": b"tail" * 5000, "202101.csv": trip_csv(1)}, 0)
    # Simulate corruption in a part of the inner ZIP that no CSV member depends on.
    outer_zip = make_zip({"inner.zip": inner_zip}, 0).replace(b"tail", b"fail", 1)
    files = frame(
        spark, "source_file string, file_bytes binary", [("a.zip", outer_zip)]
    )
    assert collect_sorted_rows(archives.list_members(files), "csv_path", "reason") == [
        ("inner.zip", "unreadable_zip")
    ]


def test_each_member_is_unzipped_once(spark, tmp_path, set_limit, monkeypatch):
    set_limit(BYTES_PER_TASK, 500)
    read_count = spark.sparkContext.accumulator(0)
    original_read_piece = csv_pieces._read_piece

    def counting_read_piece(*args):
        read_count.add(1)
        return original_read_piece(*args)

    monkeypatch.setattr(csv_pieces, "_read_piece", counting_read_piece)
    files = {
        "a.zip": make_zip({"202101.csv": trip_csv(50), "202102.csv": MALFORMED_CSV})
    }
    load_trip_files(
        list_files(spark, write_files(tmp_path / "in", files)), str(tmp_path), True
    )
    assert read_count.value == 2


def test_failure_before_manifest_write_causes_no_duplicates_or_data_loss(
    spark, tmp_path
):
    files = {
        "202101.csv": MALFORMED_CSV,
        "202102.csv": trip_csv(6),
        "202103.csv": trip_csv(2),
    }
    source = write_files(tmp_path / "in", files)
    warehouse = str(tmp_path)
    empty_manifest = trip_landing.read_manifest(spark, warehouse)
    interrupted_load = trip_landing.prepare_load(
        list_files(spark, source), empty_manifest
    )
    trip_landing.quarantine_rejected(interrupted_load, warehouse)
    partial_records = interrupted_load.records().filter(
        "yyyymm = '202101' OR record_no > 3"
    )
    partial_records.write.parquet(
        f"{warehouse}/trips_raw.parquet", partitionBy=["region", "yyyymm"]
    )

    ingest_trips(spark, source, warehouse)
    assert_warehouse_matches_files(spark, warehouse, files)


def test_sample_archive_records_match_reference(spark, tmp_path, data_dir):
    files = dict(
        fetch_duckdb_rows("SELECT source_file, file_bytes FROM trip_archives", data_dir)
    )
    ingest_trips(spark, write_files(tmp_path / "in", files), str(tmp_path))
    assert_warehouse_matches_files(spark, str(tmp_path), files)


def test_sample_archive_member_queries_match_reference(spark, data_dir):
    members = [
        (name, csv_path, *table_name.split("_"), table_name, len(csv_bytes))
        for name, content in fetch_duckdb_rows(
            "SELECT source_file, file_bytes FROM trip_archives", data_dir
        )
        for csv_path, table_name, csv_bytes in brute_force.members(name, content)
    ]
    assert_rows(loading.archive_members(spark, data_dir), members)

    loaded_keys = set(
        fetch_duckdb_rows("SELECT source_file, csv_path FROM loaded_members", data_dir)
    )
    pending = [member for member in members if member[:2] not in loaded_keys]
    assert 0 < len(pending) < len(members)
    assert_rows(loading.pending_members(spark, data_dir), pending)

    partition_counts = Counter(member[2:5] for member in members)
    partition_stats = [
        (*key, n, sum(row[5] for row in members if row[2:5] == key))
        for key, n in partition_counts.items()
    ]
    assert_rows(loading.source_partitions(spark, data_dir), partition_stats)


def test_member_stays_pending_without_exact_manifest_match(spark):
    content = make_zip({"202101.csv": b"a", "202102.csv": b"", "202103.zip": b""})
    file_rows = [("JC.zip", content), ("empty.zip", b"")]
    files = frame(spark, "source_file string, file_bytes binary", file_rows)
    entries = [("JC.zip", "202101.csv")] * 2 + [
        ("JC.zip", "202102.CSV"),
        ("old.zip", "202102.csv"),
    ]
    pending = archives.list_pending_members(
        files, frame(spark, schemas.MANIFEST_SCHEMA, entries)
    )
    members = collect_sorted_rows(
        pending.filter("error IS NULL"), "csv_path", "table_name", "size_bytes"
    )
    assert members == [("202102.csv", "JC_202102", 0)]
