"""Upsert later exports into the collision table used by all analyses, using merge-on-read.

A merge only appends new versions to ``collision_revisions``, and readers apply the latest ones on
top of ``collisions_all``. Existing files are never rewritten, so cost scales with the updates, and
an interrupted merge can be rerun without data loss. Versions that remove a crash's coordinates are
retained as tombstones, so a late-arriving older version cannot restore the crash.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk import schemas
from riderisk.operators.versions import get_latest_versions
from riderisk.sources.warehouse import (
    REVISIONS_TABLE,
    read_collisions_with_revisions,
    read_table,
    filter_geolocated,
)
from riderisk.storage.scratch import stage
from riderisk.storage.tables import append_rows, read_or_empty, overwrite_table


def create_store(collisions: DataFrame, warehouse: str) -> None:
    """Create the warehouse's collision table from deduplicated, geolocated crashes."""
    overwrite_table(
        filter_geolocated(collisions).distinct(), warehouse, "collisions_all"
    )


def read_store(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the current geolocated crashes. ``change`` is 'kept', 'updated' or 'inserted'."""
    return filter_geolocated(read_collisions_with_revisions(spark, warehouse))


def merge_updates(updates: DataFrame, warehouse: str) -> None:
    """Upsert the latest version of each crash, unless the same or a newer version is stored."""
    spark = updates.sparkSession
    incoming = stage(
        get_latest_versions(updates, ["collision_id"], "exported_at"), "updates"
    ).frame
    # IDs increase over time and revisions target recent crashes, so an ID range prunes most files.
    min_id, max_id = incoming.selectExpr(
        "min(collision_id)", "max(collision_id)"
    ).first()
    in_range = F.col("collision_id").between(min_id, max_id)

    revisions = read_or_empty(
        spark, warehouse, REVISIONS_TABLE, schemas.COLLISION_REVISIONS_SCHEMA
    ).filter(in_range)
    base = filter_geolocated(read_table(spark, warehouse, "collisions_all")).filter(
        in_range
    )
    existing = (
        revisions.selectExpr("collision_id", "exported_at", "false AS was_there")
        .union(base.selectExpr("collision_id", "NULL", "true"))
        .groupBy("collision_id")
        .agg(
            F.expr("max(exported_at) AS merged_at"),
            F.expr("bool_or(was_there) AS was_there"),
        )
    )
    new_revisions = (
        incoming.join(existing, "collision_id", "left")
        .filter("merged_at IS NULL OR exported_at > merged_at")
        .select(
            *incoming.columns, F.expr("IF(was_there, 'updated', 'inserted') AS change")
        )
    )
    append_rows(new_revisions, warehouse, REVISIONS_TABLE)
