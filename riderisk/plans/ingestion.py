"""Ingestion of source files into the master tables that all analyses read.

A warehouse is a directory containing these tables:

* ``trips_raw``: landed trip records as strings, partitioned by region and month
* ``trips_rejected``: malformed trip lines
* ``trips``: the typed trip master, partitioned by region and month
* ``collisions_all`` and ``collisions``: all crash reports, and those with coordinates
* ``collision_revisions``: crash report revisions that have been merged
* ``ingest_manifest``: the members that have been loaded
* ``trip_failures`` and ``collision_failures``: files that failed to load, with the reason
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from riderisk.functions.origin import REGIONS
from riderisk.plans.concurrency import run_concurrently
from riderisk.sources import trip_landing
from riderisk.sources.collision_export import CollisionTables, load_collisions
from riderisk.sources.trip_master import (
    MASTER_TABLE,
    build_master_trips,
    read_master,
    overwrite_master,
)
from riderisk.sources.warehouse import MONTH_PARTITION_COLUMNS
from riderisk.storage.listing import list_files


def ingest_trips(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Load trip members under ``source_dir`` not yet in the manifest, and return the manifest."""
    load_trip_files(list_files(spark, source_dir), warehouse)
    return trip_landing.read_manifest(spark, warehouse)


def load_trip_files(
    files: DataFrame, warehouse: str, extend_master: bool = False
) -> None:
    """Load the pending members of ``files`` (``path, source_file`` rows) exactly once.

    With ``extend_master``, their trips are also appended to the master table to avoid a rebuild.
    """
    spark = files.sparkSession
    load = trip_landing.prepare_load(
        files, trip_landing.read_manifest(spark, warehouse)
    )
    writers = [
        trip_landing.land_records,
        trip_landing.quarantine_rejected,
        trip_landing.report_unreadable,
    ]
    if extend_master:
        writers.append(_append_to_master)
    run_concurrently(spark, *[partial(writer, load, warehouse) for writer in writers])
    trip_landing.record_load(load, warehouse)


def rebuild_masters(spark: SparkSession, warehouse: str) -> None:
    """Rebuild both regions' master tables from the landed trip records.

    The landed records are already unique and partitioned by month, so no shuffle is needed.
    """
    overwrite_master(
        build_master_trips(trip_landing.read_landed(spark, warehouse)), warehouse
    )


def ingest_collisions(
    spark: SparkSession, source_dir: str, warehouse: str
) -> CollisionTables:
    """Overwrite the collision tables from the export files under ``source_dir``."""
    return load_collisions(list_files(spark, source_dir), warehouse)


def ingest_all_sources(
    spark: SparkSession, source_dir: str, warehouse: str
) -> DataFrame:
    """Ingest ``trips`` and ``collisions`` under ``source_dir``, and return a summary per table.

    Idempotent: previously loaded members are skipped and the other tables are overwritten.
    """

    def load_trips() -> DataFrame:
        manifest = ingest_trips(spark, f"{source_dir}/trips", warehouse)
        rebuild_masters(spark, warehouse)
        return manifest

    manifest, collisions = run_concurrently(
        spark,
        load_trips,
        lambda: ingest_collisions(spark, f"{source_dir}/collisions", warehouse),
    )
    master = read_master(spark, warehouse)
    summaries = [
        _summarize_table("ingest_manifest", manifest),
        *[
            _summarize_table(
                f"{region}_MASTER",
                master.filter(master["region"] == region),
                "started_at",
            )
            for region in REGIONS
        ],
        _summarize_table("collisions_raw", collisions.raw.frame),
        _summarize_table("collisions", collisions.clean.frame, "crash_date"),
    ]
    return reduce(DataFrame.union, summaries)


def _append_to_master(load: trip_landing.TripLoad, warehouse: str) -> None:
    trips = build_master_trips(load.records())
    trip_landing.append_idempotently(
        load, trips, warehouse, MASTER_TABLE, "record_no", MONTH_PARTITION_COLUMNS
    )


def _summarize_table(name: str, df: DataFrame, date_col: str = "NULL") -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS row_count",
        f"min(date({date_col})) AS first_date",
        f"max(date({date_col})) AS last_date",
    )
