"""Read warehouse tables with their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riderisk.functions.origin import CITY_REGION, month_table_name
from riderisk.operators.versions import get_latest_versions
from riderisk.schemas import COLLISION_REVISIONS_SCHEMA, TABLE_SCHEMAS
from riderisk.storage.tables import read_if_exists, read_or_empty, table_path

MONTH_PARTITION_COLUMNS = ["region", "yyyymm"]
REVISIONS_TABLE = "collision_revisions"


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a known table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(warehouse, name))


def read_trips(
    spark: SparkSession, warehouse: str, region: str = CITY_REGION
) -> DataFrame:
    """Read one region's trips from the master table."""
    trips = read_table(spark, warehouse, "trips")
    return trips.filter(trips["region"] == region)


def read_collisions_with_revisions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read crash reports with their latest revisions applied, plus ``exported_at, change``."""
    original = read_table(spark, warehouse, "collisions_all").selectExpr(
        "*", "to_timestamp_ntz(NULL) AS exported_at", "'kept' AS change"
    )
    revisions = read_if_exists(
        spark, warehouse, REVISIONS_TABLE, COLLISION_REVISIONS_SCHEMA
    )
    if revisions is None:
        return original
    latest_revisions = get_latest_versions(revisions, ["collision_id"], "exported_at")
    return original.join(revisions, "collision_id", "anti").unionByName(
        latest_revisions
    )


def read_collisions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the current version of all crash reports."""
    return read_collisions_with_revisions(spark, warehouse).drop(
        "exported_at", "change"
    )


def read_crashes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the current crash reports that have coordinates."""
    return filter_geolocated(read_collisions(spark, warehouse))


def read_neighborhoods(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the optional lookup table that maps ZIP codes to neighborhoods."""
    return read_or_empty(
        spark, warehouse, "neighborhoods", TABLE_SCHEMAS["neighborhoods"]
    )


def filter_geolocated(collisions: DataFrame) -> DataFrame:
    """Filter to crash reports with non-null coordinates; (0, 0) is treated as valid."""
    return collisions.filter("latitude IS NOT NULL AND longitude IS NOT NULL")


def filter_month_partitions(df: DataFrame, table_names: Sequence[str]) -> DataFrame:
    """Prune a table partitioned by ``MONTH_PARTITION_COLUMNS`` to months such as 'NYC_202106'."""
    return df.filter(month_table_name().isin(list(table_names)))
