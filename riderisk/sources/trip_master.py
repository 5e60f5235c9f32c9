"""Read and write the trip master table, partitioned by region and month."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riderisk import schemas
from riderisk.functions.origin import UNKNOWN_MONTH, month_table_name
from riderisk.settings import ROWS_PER_TASK
from riderisk.sources.harmonize import harmonize
from riderisk.sources.warehouse import MONTH_PARTITION_COLUMNS, filter_month_partitions
from riderisk.storage.tables import (
    Table,
    append_rows,
    read_or_empty,
    overwrite_partitions,
)

MASTER_TABLE = "trips"


def read_master(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the trips of all regions, including their source record keys."""
    master_df = read_or_empty(
        spark, warehouse, MASTER_TABLE, schemas.TRIP_MASTER_SCHEMA
    )
    reordered_df = master_df.select(
        *StructType.fromDDL(schemas.TRIP_MASTER_SCHEMA).names
    )
    # Empty partition values are read back as null. These columns are never null, so restore ''.
    return reordered_df.fillna("", MONTH_PARTITION_COLUMNS)


def build_master_trips(records: DataFrame) -> DataFrame:
    """Harmonize records for the master table, dropping those with an unknown month."""
    return harmonize(records).filter(F.col("yyyymm") != UNKNOWN_MONTH)


def build_deduplicated_master_trips(records: DataFrame) -> DataFrame:
    """Apply ``build_master_trips`` and remove duplicates caused by loader retries.

    A single shuffle both co-locates duplicates and partitions the trips by month for writing. The
    bucket count is sized for a skewed month that holds a third of all records.
    """
    num_buckets = (
        math.ceil(records.count() / 3 / ROWS_PER_TASK.get(records.sparkSession)) or 1
    )
    bucketed_df = build_master_trips(records).withColumn(
        "bucket", F.expr(f"pmod(hash(ride_id), {num_buckets})")
    )
    return (
        bucketed_df.repartition(*MONTH_PARTITION_COLUMNS, "bucket")
        .distinct()
        .drop("bucket")
    )


def repartition_by_month(trips: DataFrame) -> DataFrame:
    """Rebalance trips by region and month for writing, splitting large months across tasks."""
    return trips.hint("rebalance", *MONTH_PARTITION_COLUMNS)


def overwrite_master(trips: DataFrame, warehouse: str) -> None:
    """Overwrite the whole master table. Call ``repartition_by_month`` on unclustered trips first."""
    overwrite_partitions(
        trips, warehouse, MASTER_TABLE, MONTH_PARTITION_COLUMNS, keep_others=False
    )


def merge_trips(trips: Table, warehouse: str) -> None:
    """Idempotently insert the trips whose ``ride_id`` is not yet in the master table.

    Only the IDs in the affected month partitions are read, and no existing file is rewritten.
    """
    incoming_df = trips.frame
    months = incoming_df.agg(F.collect_set(month_table_name())).collect()[0][0]
    existing_df = filter_month_partitions(
        read_master(incoming_df.sparkSession, warehouse), months
    )
    new_trips = incoming_df.join(
        existing_df.select("ride_id"), "ride_id", "anti"
    ).select(*incoming_df.columns)
    append_rows(
        repartition_by_month(new_trips),
        warehouse,
        MASTER_TABLE,
        MONTH_PARTITION_COLUMNS,
    )


def summarize_by_month(master_df: DataFrame) -> DataFrame:
    """Aggregate member counts, trip counts and total duration by region and month."""
    return (
        master_df.groupBy(*MONTH_PARTITION_COLUMNS, "source_file", "csv_path")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("count(duration_seconds) AS timed"),
            F.expr("sum(duration_seconds) AS seconds"),
        )
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(
            F.expr("count(source_file) AS members"),
            F.expr("sum(trips) AS trip_count"),
            F.expr("sum(timed) AS timed_trips"),
            F.expr("coalesce(sum(seconds), 0) AS total_seconds"),
        )
    )
