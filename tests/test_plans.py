"""Tests for the end-to-end jobs and the CLI."""

import csv
import re
from datetime import date, datetime
from pathlib import Path

from riderisk import cli, schemas
from riderisk.catalog import discover_named_queries
from riderisk.plans.exploration import write_exploration_report
from riderisk.plans.ingestion import ingest_all_sources
from riderisk.plans.refresh import refresh_station_risk
from riderisk.plans.risk_analysis import Scenario, compare_scenarios, run_risk_analysis
from riderisk.plans.route_network import store_route_network
from riderisk.sources.collision_store import create_store
from riderisk.sources.trip_master import overwrite_master
from riderisk.sources.warehouse import (
    read_crashes,
    read_neighborhoods,
    read_table,
    read_trips,
)
from riderisk.storage.tables import overwrite_table
from tests.deliveries import collision_csv, write_files, trip_csv, make_zip
from tests.support import (
    assert_matches_sql,
    assert_rows,
    frame,
    make_crashes,
    make_trips,
    collect_sorted_rows,
    fetch_duckdb_rows,
)

SOURCE_FILES = {
    "trips/2021.zip": make_zip(
        {"202106_1.csv": trip_csv(2), "202106_2.csv": trip_csv(2)}
    ),
    "trips/undated.csv": trip_csv(7),
    "collisions/page.csv": collision_csv(
        [{}, {"CRASH DATE": "01/02/2020"}, {"LATITUDE": ""}]
    ),
}


def read_report(report_dir: Path) -> list[dict]:
    [report_path] = report_dir.glob("*.csv")
    with report_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def test_ingestion_is_idempotent_and_warehouse_is_queryable(spark, tmp_path, capsys):
    source = write_files(tmp_path / "source", SOURCE_FILES)
    warehouse = str(tmp_path / "warehouse")
    cli.main(["ingest", source, warehouse])
    assert_rows(
        ingest_all_sources(spark, source, warehouse),
        [
            ("ingest_manifest", 3, None, None),
            ("NYC_MASTER", 4, date(2021, 6, 7), date(2021, 6, 7)),
            ("JC_MASTER", 0, None, None),
            ("collisions_raw", 3, None, None),
            ("collisions", 2, date(2020, 1, 2), date(2021, 9, 21)),
        ],
    )
    cli.main(
        ["query", warehouse, "top_start_stations", "--save", str(tmp_path / "top")]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "top"))) == [
        ("Elm St", 4)
    ]
    capsys.readouterr()
    cli.main(["sql", warehouse, "SELECT count(*) AS Crashes FROM collisions"])
    assert capsys.readouterr().out.replace("|", " ").split()[1::2] == ["crashes", "2"]


def test_cli_lists_all_queries_with_descriptions(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_named_queries())
    assert all(line.endswith(".") for line in lines)


def test_readme_example_runs(spark, data_dir, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example.replace('"warehouse"', repr(data_dir)), {})
    assert "risk_index" in capsys.readouterr().out


def test_risk_analysis_summary_matches_outputs(spark, tmp_path, data_dir):
    def get_expected_totals(query_name: str, trips_column: str) -> tuple:
        statement = discover_named_queries()[query_name].statement
        totals_sql = f"SELECT count(*), sum({trips_column})::BIGINT FROM ({statement})"
        return fetch_duckdb_rows(totals_sql, data_dir)[0]

    trips = read_trips(spark, data_dir)
    crashes = read_crashes(spark, data_dir)
    summary = run_risk_analysis(trips, crashes, str(tmp_path))
    watchlist = read_report(tmp_path / "liability_watchlist.csv")
    assert [row["position"] for row in watchlist] == [
        str(rank) for rank in range(1, 11)
    ]
    assert_rows(
        summary,
        [
            (
                "station_safety_index",
                *get_expected_totals("station_safety_index", "trip_count"),
            ),
            (
                "insurance_tiers",
                *get_expected_totals("station_safety_index", "trip_count"),
            ),
            (
                "risk_classifier",
                *get_expected_totals("risk_training_set", "trip_count"),
            ),
            (
                "liability_watchlist",
                10,
                sum(int(row["trip_count"]) for row in watchlist),
            ),
            ("route_risk_graph", *get_expected_totals("route_risk_graph", "volume")),
            ("riskiest_routes", *get_expected_totals("riskiest_routes", "volume")),
            ("route_risk_map", *get_expected_totals("geofence_routes", "volume")),
        ],
    )


def test_risk_analysis_rerun_overwrites_outputs_without_requiring_classifier(
    spark, tmp_path
):
    station_name = ' Pier "9",\nNorth\\ '
    crashes = make_crashes(spark, [{"cyclist_injured": 1}])
    run_risk_analysis(make_trips(spark, [{}]), crashes, str(tmp_path))
    trips = make_trips(spark, [{"start_station_name": station_name}] * 7)
    summary = collect_sorted_rows(run_risk_analysis(trips, crashes, str(tmp_path)))
    assert [row for row in summary if row[1:] != (1, 7)] == [("risk_classifier", 0, 0)]
    [station] = read_report(tmp_path / "liability_watchlist.csv")
    assert (station["name"], float(station["risk_index"])) == (station_name, 30000 / 7)
    [route] = read_report(tmp_path / "riskiest_routes.csv")
    assert (route["source"], route["s_lat"], route["path_accidents"]) == (
        station_name,
        "40.75",
        "1",
    )


def three_stations(spark):
    """Build three single-route stations with 1, 2 and 4 trips, and one injury crash near all."""
    trips = make_trips(spark, [{"start_station_name": name} for name in "ABBCCCC"])
    return trips, make_crashes(spark, [{"cyclist_injured": 1}])


def test_cli_forwards_analysis_options(spark, tmp_path):
    for table_name, df in zip(("trips", "collisions_all"), three_stations(spark)):
        overwrite_table(df, str(tmp_path), table_name)
    options = "--n-clusters 2 --injury-cost 70 --top-n 1 --min-volume 2".split()
    cli.main(["analyze", str(tmp_path), str(tmp_path / "out"), *options])
    tiers = fetch_duckdb_rows(
        "SELECT count(DISTINCT insurance_tier) FROM insurance_tiers", tmp_path / "out"
    )
    assert tiers == [(2,)]
    watchlist = read_report(tmp_path / "out/liability_watchlist.csv")
    assert [row["est_liability"] for row in watchlist] == ["70"] * 3
    assert [
        row["source"] for row in read_report(tmp_path / "out/riskiest_routes.csv")
    ] == ["B"]


def test_each_scenario_writes_separate_outputs(spark, tmp_path):
    scenarios = {
        "usual": Scenario(),
        "it's": Scenario(2, 70, 1, 2),
        "bare": Scenario(1, 0, 5, 9),
    }
    assert collect_sorted_rows(
        compare_scenarios(*three_stations(spark), str(tmp_path), scenarios)
    ) == [
        ("bare", 1, 0, 0, 0, 0, 0),
        ("it's", 2, 210, 2, 6, 1, 1),
        ("usual", 3, 105_000, 3, 7, 3, 3),
    ]
    reports = [
        read_report(tmp_path / name / "riskiest_routes.csv") for name in scenarios
    ]
    assert list(map(len, reports)) == [3, 1, 0]


def test_refresh_updates_downstream_queries_and_is_idempotent(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    changes_dir = str(tmp_path / "changes")
    overwrite_master(make_trips(spark, [{}]), warehouse)
    create_store(make_crashes(spark, [{"cyclist_injured": 1}]), warehouse)
    raw_rows = [
        ("a.zip", "202107.csv", n, ["start_station_name"], [s])
        for n, s in enumerate("AN")
    ]
    revision = {"exported_at": datetime(2023, 4, 1), "cyclist_killed": 1}
    records = overwrite_table(
        frame(spark, schemas.TRIP_RECORDS_SCHEMA, raw_rows), changes_dir, "trips_raw"
    ).frame
    updates = make_crashes(spark, [revision], schemas.COLLISION_UPDATES_SCHEMA)
    overwrite_table(updates, changes_dir, "collision_updates")

    scores = [("A", 2, 1, 0, 1, 50000.0, 500_000, 1), ("N", 1, 0, 0, 0, 0.0, 0, 2)]
    assert_rows(
        refresh_station_risk(records, updates, warehouse),
        [(*scores[0], 30000.0, 35_000, 1), (*scores[1], None, None, None)],
    )
    cli.main(["refresh", changes_dir, warehouse, "--save", str(tmp_path / "again")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "again")),
        [(*row, *row[5:]) for row in scores],
    )
    safety_index = discover_named_queries()["station_safety_index"].run(
        spark, warehouse
    )
    assert collect_sorted_rows(safety_index, "name", "deaths") == [("A", 1), ("N", 0)]


def test_stored_network_is_reused_on_request_unless_unreadable(spark, tmp_path):
    def store_and_collect_volumes(trip_count: int, reuse: bool) -> list[tuple]:
        inputs = make_trips(spark, [{}] * trip_count), make_crashes(spark, [{}])
        return collect_sorted_rows(
            store_route_network(*inputs, str(tmp_path), reuse).edges, "volume"
        )

    assert store_and_collect_volumes(1, reuse=True) == [(1,)]
    assert store_and_collect_volumes(2, reuse=True) == [(1,)]
    assert store_and_collect_volumes(3, reuse=False) == [(3,)]
    for parquet_file in tmp_path.glob("route_graph_vertices.parquet/*.parquet"):
        # Simulate a corrupt Parquet file.
        parquet_file.write_bytes(b"damaged")
    assert store_and_collect_volumes(4, reuse=True) == [(4,)]


def test_exploration_report_tables_match_named_queries(spark, tmp_path, data_dir):
    summary = write_exploration_report(
        read_trips(spark, data_dir),
        read_table(spark, data_dir, "collisions_all"),
        read_neighborhoods(spark, data_dir),
        str(tmp_path),
    )
    section_counts = summary.groupBy("section").count()
    assert_rows(section_counts, [("trips", 12), ("collisions", 15), ("risk", 5)])
    for name, section, row_count in collect_sorted_rows(summary):
        report_df = spark.read.parquet(str(tmp_path / section / f"{name}.parquet"))
        assert_matches_sql(
            report_df, discover_named_queries()[name].statement, data_dir
        )
        assert fetch_duckdb_rows(
            f"SELECT count(*) FROM {name}", tmp_path / section
        ) == [(row_count,)]
