"""Tests that streaming queries handle late data, restarts and replayed micro-batches."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from riderisk import cli, schemas
from riderisk.plans.ingestion import ingest_trips, rebuild_masters
from riderisk.settings import STATE_PARTITIONS
from riderisk.sources.failures import read_failures
from riderisk.sources.trip_landing import read_landed, read_manifest
from riderisk.sources.trip_master import read_master
from riderisk.storage.tables import overwrite_table
from riderisk.streaming import (
    archive_ingest,
    casualty_revisions,
    daily_risk_rate,
    station_demand,
    station_risk,
)
from riderisk.streaming.live_table import LiveTable, LiveWriter
from riderisk.streaming.running import read_file_stream
from tests.deliveries import write_files, trip_csv, make_zip
from tests.support import (
    NOON,
    assert_rows,
    frame,
    make_crashes,
    make_trips,
    collect_sorted_rows,
)

OLD_TIMESTAMP = datetime(2016, 1, 1)


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a failure right after the batch's writes."""
    last_commit = max(output_dir.glob("_checkpoints/*/commits/[0-9]"))
    for commit_file in last_commit.parent.glob(f"*{last_commit.name}*"):
        commit_file.unlink()


def test_live_table_preserves_unchanged_keys_across_generations(spark, tmp_path):
    table = LiveTable("counts", "name string, n long", ["name"], generation_batches=2)
    batches = {
        0: [(None, 1), ("busy", 0)],
        1: [("busy", 1)],
        2: [],
        3: [],
        4: [("busy", None)],
    }
    for batch_id in [*batches, 4]:
        changes = frame(spark, table.schema, batches[batch_id])
        LiveWriter(table, str(tmp_path)).write(changes, batch_id)
    assert_rows(table.read(spark, str(tmp_path)), [(None, 1), ("busy", None)])
    assert ("busy", 0, 0) not in collect_sorted_rows(
        table.history(spark, str(tmp_path))
    )


def test_live_writer_retains_only_recent_generations(spark, tmp_path):
    table = LiveTable("counts", "name string, n long", ["name"], generation_batches=1)
    writer = LiveWriter(table, str(tmp_path))
    for batch_id in range(7):
        writer.write(frame(spark, table.schema, [(str(batch_id), batch_id)]), batch_id)
    assert table.generations(spark, str(tmp_path)) == [4, 5, 6]
    assert_rows(table.read(spark, str(tmp_path)), [(str(n), n) for n in range(7)])


def test_station_demand(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = tmp_path / "output"

    def append_and_process(*trips: dict) -> None:
        make_trips(spark, trips).write.parquet(input_dir, mode="append")
        cli.main(["watch-demand", input_dir, str(output_dir)])

    append_and_process(
        {}, {"member_casual": None}, {"started_at": None}, {"start_station_name": None}
    )
    assert_rows(
        station_demand.read(spark, str(output_dir)), [("NYC", "A", NOON.date(), 2, 1)]
    )
    delete_last_commit(output_dir)
    append_and_process({}, {"started_at": OLD_TIMESTAMP, "start_station_name": ""})
    assert_rows(
        station_demand.read(spark, str(output_dir)),
        [("NYC", "A", NOON.date(), 3, 2), ("NYC", "", OLD_TIMESTAMP.date(), 1, 1)],
    )


def test_running_stream_updates_table_after_each_batch(
    spark, tmp_path, set_conf, set_limit, monkeypatch
):
    set_conf("spark.sql.shuffle.partitions", "999")
    set_limit(STATE_PARTITIONS, 3)
    monkeypatch.setattr(
        spark.conf, "set", lambda *_: pytest.fail("The session was changed.")
    )
    input_dir = write_files(tmp_path / "inbox", {})
    output_dir = str(tmp_path / "output")
    query = station_demand.start(
        read_file_stream(spark, input_dir, schemas.TRIPS_SCHEMA),
        output_dir,
        "0 seconds",
    )
    try:
        for rides in (1, 2):
            make_trips(spark, [{}]).write.parquet(input_dir, mode="append")
            query.processAllAvailable()
            assert collect_sorted_rows(
                station_demand.read(spark, output_dir), "rides"
            ) == [(rides,)]
    finally:
        query.stop()
    state_stores = list(Path(output_dir).glob("_checkpoints/*/state/0/[0-9]*"))
    assert len(state_stores) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "999"


def test_station_risk(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = tmp_path / "output"
    trips = make_trips(
        spark, [{}, {}, {"start_station_name": "Quiet", "start_lat": None}]
    )
    overwrite_table(trips, str(tmp_path), "trips")

    def append_and_process(*crashes: dict) -> None:
        make_crashes(spark, crashes).write.parquet(input_dir, mode="append")
        cli.main(["watch-station-risk", str(tmp_path), input_dir, str(output_dir)])

    append_and_process({"cyclist_injured": 1}, {"latitude": None, "cyclist_killed": 5})
    delete_last_commit(output_dir)
    append_and_process(
        {"cyclist_injured": 1}, {"cyclist_injured": None, "cyclist_killed": 1}
    )
    assert_rows(
        station_risk.read(spark, str(output_dir)),
        [("A", 2, 3, 2, 1, 80000.0, 570_000), ("Quiet", 1, 0, 0, 0, 0.0, 0)],
    )


def test_daily_risk_rate_when_either_stream_lags(spark, tmp_path):
    trips_dir = str(tmp_path / "a")
    crashes_dir = str(tmp_path / "b")
    output_dir = tmp_path / "output"

    def append_and_process(trips: list[dict], crashes: list[dict]) -> None:
        make_trips(spark, trips).write.parquet(trips_dir, mode="append")
        make_crashes(spark, crashes).write.parquet(crashes_dir, mode="append")
        cli.main(["watch-daily-risk", trips_dir, crashes_dir, str(output_dir)])

    append_and_process(
        [{}, {}, {"region": "JC"}],
        [{"crash_date": OLD_TIMESTAMP.date(), "cyclist_injured": None}],
    )
    assert daily_risk_rate.read(spark, str(output_dir)).isEmpty()
    delete_last_commit(output_dir)
    append_and_process(
        [{"started_at": OLD_TIMESTAMP}], [{"cyclist_injured": 2}, {"longitude": None}]
    )
    assert_rows(
        daily_risk_rate.read(spark, str(output_dir)),
        [(NOON.date(), 2, 1, 2, 50000.0), (OLD_TIMESTAMP.date(), 1, 1, 0, 100000.0)],
    )


def test_revisions_retract_earlier_versions_from_totals(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = tmp_path / "output"

    def append_and_process(*versions: tuple) -> None:
        rows = [
            {
                "collision_id": collision_id,
                "exported_at": datetime(2023, 4, day),
                **overrides,
            }
            for collision_id, day, overrides in versions
        ]
        make_crashes(spark, rows, schemas.COLLISION_UPDATES_SCHEMA).write.parquet(
            input_dir, mode="append"
        )
        cli.main(["watch-revisions", input_dir, str(output_dir)])

    june = date(2021, 6, 1)
    injury_crash = {"borough": "BRONX", "cyclist_injured": 2}
    append_and_process(
        (1, 5, injury_crash),
        (1, 5, injury_crash),
        (2, 5, {}),
        (3, 5, {"latitude": None}),
        (4, 5, {}),
    )
    assert_rows(
        casualty_revisions.read(spark, str(output_dir)),
        [(june, "BRONX", 1, 2, 0), (june, None, 2, 0, 0)],
    )
    append_and_process(
        (1, 6, {"crash_date": None, "cyclist_killed": 1}), (2, 6, {"longitude": None})
    )
    delete_last_commit(output_dir)
    append_and_process((1, 4, injury_crash), (3, 4, injury_crash), (4, 5, {}))
    assert_rows(
        casualty_revisions.read(spark, str(output_dir)),
        [(None, None, 1, 0, 1), (june, None, 1, 0, 0)],
    )


def test_archives_load_into_master_exactly_once_after_failure_before_manifest_write(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    warehouse = tmp_path / "warehouse"

    def append_and_process(files: dict[str, bytes]) -> None:
        write_files(input_dir, files)
        for late_file in input_dir.glob("late/*"):
            os.utime(late_file, (OLD_TIMESTAMP.timestamp(),) * 2)
        cli.main(["watch-archives", str(input_dir), str(warehouse)])

    with monkeypatch.context() as patcher:
        patcher.setattr("riderisk.sources.trip_landing.record_load", lambda *_: None)
        append_and_process(
            {
                "a b%20.zip": make_zip(
                    {"202106.csv": trip_csv(2), "undated.csv": trip_csv(1)}
                )
            }
        )
    delete_last_commit(warehouse)
    # Simulate a failed download.
    failed_download = {"202107.zip": b"404"}
    append_and_process(
        {
            "late/202106.csv": trip_csv(1) + b",,\n",
            "JC-201601.csv": trip_csv(1),
            **failed_download,
        }
    )

    assert_rows(
        archive_ingest.read(spark, str(warehouse)),
        [("NYC", "202106", 2, 4, 3, 1800.0), ("JC", "201601", 1, 1, 1, 600.0)],
    )
    assert read_manifest(spark, str(warehouse)).count() == 4
    assert read_landed(spark, str(warehouse)).count() == 6
    streamed_rows = collect_sorted_rows(read_master(spark, str(warehouse)))
    rebuild_masters(spark, str(warehouse))
    assert collect_sorted_rows(read_master(spark, str(warehouse))) == streamed_rows


def test_streaming_matches_batch_load_for_hidden_and_empty_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    stream_warehouse = str(tmp_path / "a")
    batch_warehouse = str(tmp_path / "b")
    ignored_by_spark = {
        "_202101.csv": trip_csv(1),
        ".202102.csv": trip_csv(2),
        "empty.zip": b"",
    }
    for files in ({"202103.csv": trip_csv(3)}, ignored_by_spark, {}):
        archive_ingest.start(
            spark, write_files(input_dir, files), stream_warehouse
        ).awaitTermination()
    ingest_trips(spark, str(input_dir), batch_warehouse)
    rebuild_masters(spark, batch_warehouse)
    for reader in (read_manifest, read_master, read_failures):
        tables = [
            reader(spark, path).drop("ingested_at", "failed_at")
            for path in (stream_warehouse, batch_warehouse)
        ]
        assert collect_sorted_rows(tables[0]) == collect_sorted_rows(tables[1]) != []
