"""Command-line interface for ingestion, analyses, queries and streaming jobs."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riderisk.catalog import discover_named_queries
from riderisk.functions.origin import CITY_REGION, REGIONS
from riderisk.plans.adhoc import run_sql
from riderisk.plans.exploration import write_exploration_report
from riderisk.plans.ingestion import ingest_all_sources
from riderisk.plans.rebuild import rebuild_from_deliveries
from riderisk.plans.refresh import refresh_station_risk
from riderisk.plans.risk_analysis import BASE_SCENARIO, Scenario, run_risk_analysis
from riderisk.schemas import TABLE_SCHEMAS
from riderisk.session import build_session
from riderisk.sources.failures import read_failures
from riderisk.sources.warehouse import (
    read_collisions,
    read_crashes,
    read_neighborhoods,
    read_trips,
)
from riderisk.storage.scratch import scratch_scope
from riderisk.storage.tables import read_or_empty
from riderisk.streaming import (
    archive_ingest,
    casualty_revisions,
    daily_risk_rate,
    station_demand,
    station_risk,
)
from riderisk.streaming.running import read_file_stream

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]

_FOLDER_OPTIONS = {
    "source": "folder with a 'trips' and a 'collisions' folder of delivered files",
    "archives": "folder in which trip ZIPs and CSVs appear",
    "trips": "folder in which Parquet files of trips appear",
    "crashes": "folder in which Parquet files of crash reports appear",
    "updates": "folder in which Parquet files of revised crash reports appear",
    "live": "folder for the stream's result and progress",
    "warehouse": "folder of the stored tables",
    "output": "folder for the results; earlier results in it are replaced",
    "changes": "folder with new landed records as 'trips_raw', revisions as 'collision_updates'",
}

_SCENARIO_OPTIONS = {
    "n_clusters": "number of insurance tiers",
    "injury_cost": "expected claim per cyclist injured, in dollars",
    "death_cost": "expected claim per cyclist killed, in dollars",
    "top_n": "number of riskiest routes to report",
    "min_volume": "fewest trips that a route of the network needs",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or save its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(discover_named_queries().items()):
            print(f"{name:28}{query.purpose}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riderisk").setLevel(logging.INFO)
    spark = build_session(options.master)
    with scratch_scope(spark):
        result = options.job(spark, options)
        if options.save:
            result.write.parquet(options.save)
        else:
            result.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riderisk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(name: str, job: Job, *folders: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for folder in folders:
            subparser.add_argument(folder, help=_FOLDER_OPTIONS[folder])
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new table"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=50, help="rows to print"
        )
        return subparser

    add_command("ingest", _ingest, "source", "warehouse")
    analyze_parser = add_command("analyze", _analyze, "warehouse", "output")
    analyze_parser.add_argument(
        "--reuse-network", action="store_true", help="keep a stored route network"
    )
    for scenario_parser in (
        analyze_parser,
        add_command("rebuild", _rebuild, "source", "output"),
    ):
        for name, help_text in _SCENARIO_OPTIONS.items():
            flag = f"--{name.replace('_', '-')}"
            default = getattr(BASE_SCENARIO, name)
            scenario_parser.add_argument(
                flag, type=int, default=default, help=f"{help_text} ({default})"
            )
    add_command("refresh", _refresh, "changes", "warehouse")
    add_command("failures", _failures, "warehouse")
    for report_parser in (
        analyze_parser,
        add_command("explore", _explore, "warehouse", "output"),
    ):
        report_parser.add_argument("--region", choices=REGIONS, default=CITY_REGION)
    add_command("query", _query, "warehouse").add_argument(
        "name", choices=discover_named_queries(), metavar="name"
    )
    add_command("sql", _sql, "warehouse").add_argument("statement")
    for stream_parser in (
        add_command("watch-archives", _watch_archives, "archives", "warehouse"),
        add_command("watch-demand", _watch_demand, "trips", "live"),
        add_command(
            "watch-station-risk", _watch_station_risk, "warehouse", "crashes", "live"
        ),
        add_command("watch-daily-risk", _watch_daily_risk, "trips", "crashes", "live"),
        add_command("watch-revisions", _watch_revisions, "updates", "live"),
    ):
        stream_parser.add_argument(
            "--every", help="keep running at an interval such as '10 minutes'"
        )
    return parser


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load trip archives and the collision export into the master tables."""
    return ingest_all_sources(spark, options.source, options.warehouse)


def _analyze(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the station index, tiers, classifier, watchlist and route reports."""
    trips = read_trips(spark, options.warehouse, options.region)
    crashes = read_crashes(spark, options.warehouse)
    scenario = _build_scenario(options)
    return run_risk_analysis(
        trips, crashes, options.output, options.reuse_network, scenario
    )


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest and analyse the source files in a single run."""
    return rebuild_from_deliveries(
        spark, options.source, options.output, _build_scenario(options)
    )


def _build_scenario(options: argparse.Namespace) -> Scenario:
    return Scenario(**{name: getattr(options, name) for name in _SCENARIO_OPTIONS})


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge new trips and revised crashes, and show the changes in station risk."""
    raw_trips, collision_updates = (
        read_or_empty(spark, options.changes, name, TABLE_SCHEMAS[name])
        for name in ("trips_raw", "collision_updates")
    )
    return refresh_station_risk(raw_trips, collision_updates, options.warehouse)


def _failures(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the files and entries that could not be loaded, and why."""
    return read_failures(spark, options.warehouse)


def _explore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the tables used by the exploratory charts."""
    return write_exploration_report(
        read_trips(spark, options.warehouse, options.region),
        read_collisions(spark, options.warehouse),
        read_neighborhoods(spark, options.warehouse),
        options.output,
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one named query."""
    return discover_named_queries()[options.name].run(spark, options.warehouse)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over NYC_MASTER, JC_MASTER, collisions and failures."""
    return run_sql(spark, options.warehouse, options.statement)


def _watch_archives(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally ingest new trip archives into the master tables."""
    stream = archive_ingest.start(
        spark, options.archives, options.warehouse, options.every
    )
    stream.awaitTermination()
    return archive_ingest.read(spark, options.warehouse)


def _watch_demand(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally update daily trip counts per station."""
    trips = read_file_stream(spark, options.trips, TABLE_SCHEMAS["trips"])
    station_demand.start(trips, options.live, options.every).awaitTermination()
    return station_demand.read(spark, options.live)


def _watch_station_risk(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally update each station's risk index and liability."""
    trips = read_trips(spark, options.warehouse)
    crashes = read_file_stream(spark, options.crashes, TABLE_SCHEMAS["collisions_all"])
    station_risk.start(trips, crashes, options.live, options.every).awaitTermination()
    return station_risk.read(spark, options.live)


def _watch_daily_risk(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally update the daily rate of crashes per 100,000 trips."""
    trips = read_file_stream(spark, options.trips, TABLE_SCHEMAS["trips"])
    crashes = read_file_stream(spark, options.crashes, TABLE_SCHEMAS["collisions_all"])
    daily_risk_rate.start(
        trips, crashes, options.live, options.every
    ).awaitTermination()
    return daily_risk_rate.read(spark, options.live)


def _watch_revisions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update monthly borough casualty totals as crash reports are revised."""
    updates = read_file_stream(
        spark, options.updates, TABLE_SCHEMAS["collision_updates"]
    )
    casualty_revisions.start(updates, options.live, options.every).awaitTermination()
    return casualty_revisions.read(spark, options.live)
