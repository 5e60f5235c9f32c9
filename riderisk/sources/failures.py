"""Track source files and archive entries that failed to load.

Trip failures have one of these reasons:

* ``unreadable_zip``: an outer or nested ZIP is empty, truncated, not a ZIP, or a corrupt entry
* ``damaged_member``: a member cannot be decompressed, or fails its checksum
* ``empty_member``: a member has zero bytes
* ``duplicate_name``: another member with the same file name and path was selected instead

Collision failures use the first matching reason: ``missing_header``, ``field_count``,
``bad_value``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from riderisk import schemas
from riderisk.functions.wallclock import utc_now
from riderisk.storage.tables import append_rows, read_or_empty

log = logging.getLogger(__name__)

TRIP_FAILURES_TABLE = "trip_failures"
COLLISION_FAILURES_TABLE = "collision_failures"

_MAX_LOGGED_FAILURES = 20


def report_failures(failures: DataFrame, warehouse: str, table_name: str) -> None:
    """Append all failures to a table and log the first few."""
    report_df = failures.select("path", "source_file", "entry_path", "reason", "detail")
    if examples := report_df.take(_MAX_LOGGED_FAILURES):
        append_rows(report_df.withColumn("failed_at", utc_now()), warehouse, table_name)
        details = "".join(
            f"\n  {row.path} [{row.entry_path}]: {row.detail}" for row in examples
        )
        log.warning(
            "Some files were not loaded; the table %s lists them all:%s",
            table_name,
            details,
        )


def read_failures(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read all recorded load failures. ``entry_path`` is '' for outer ZIPs and collision files."""
    trip_failures, collision_failures = (
        read_or_empty(spark, warehouse, table_name, schemas.FAILURES_SCHEMA)
        for table_name in (TRIP_FAILURES_TABLE, COLLISION_FAILURES_TABLE)
    )
    return trip_failures.union(collision_failures)
