"""Ingest trip members into month tables exactly once, with a manifest and a quarantine table.

A load has three steps. ``prepare_load`` decompresses each pending member once into staged blocks of
lines, which it uses to detect unreadable members and malformed lines and to assign line numbers.
``land_records`` then writes the records of valid members to their month partitions without a
shuffle. Finally, ``record_load`` commits those members to the manifest.

A run that fails before the last step is safe to retry: rows it already wrote are skipped.
Only one load may write to a warehouse at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk import schemas
from riderisk.functions.csv_fields import field_count, split_fields
from riderisk.functions.origin import month_table_name
from riderisk.functions.wallclock import utc_now
from riderisk.operators.joins import lookup_join
from riderisk.sources.archives import MEMBER_KEY, list_pending_members
from riderisk.sources.csv_pieces import Workload, read_splits
from riderisk.sources.failures import TRIP_FAILURES_TABLE, report_failures
from riderisk.sources.warehouse import MONTH_PARTITION_COLUMNS, filter_month_partitions
from riderisk.storage.scratch import stage
from riderisk.storage.tables import Table, append_rows, read_if_exists, read_or_empty

_SPLIT_KEY = [*MEMBER_KEY, "start"]
_SPLIT_COLUMNS = [*_SPLIT_KEY, "table_name", "path", "size_bytes"]


@dataclass(frozen=True)
class TripLoad:
    """A staged load: raw ``blocks``, per-split stats (``checked``) and valid splits (``pieces``)."""

    blocks: DataFrame
    checked: Table
    pieces: DataFrame
    rejected: DataFrame
    failures: DataFrame
    table_names: list[str]

    def records(self) -> DataFrame:
        """Return the well-formed records, with each month in as few tasks as its size allows."""
        valid_splits = self.pieces.select(*_SPLIT_KEY, "lines_before")
        size_bytes = self.checked.bytes
        blocks = lookup_join(
            self.blocks, valid_splits, _SPLIT_KEY, "inner", lookup_bytes=size_bytes
        )
        # Filtering inside the generator parses each line once; a ``where`` would parse it again.
        valid_fields = F.filter(
            F.array(split_fields("line")),
            lambda fields: F.size(fields) == F.size("header_names"),
        )
        return (
            _explode_lines(blocks.withColumn("header_names", split_fields("header")))
            .filter("line <> '' AND is_valid_utf8(line)")
            .select(
                *MEMBER_KEY,
                F.expr("lines_before + line_in_piece AS record_no"),
                "header_names",
                F.explode(valid_fields).alias("cell_values"),
                *MONTH_PARTITION_COLUMNS,
            )
        )


def read_manifest(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the manifest of ingested members."""
    return read_or_empty(spark, warehouse, "ingest_manifest", schemas.MANIFEST_SCHEMA)


def read_landed(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the raw records from all month tables."""
    return read_or_empty(spark, warehouse, "trips_raw", schemas.LANDED_RECORDS_SCHEMA)


def get_month_table_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each month table's manifest ``members`` count and actual stored ``row_count``.

    Manifest entries imported from another loader have no table name and are excluded.
    """
    member_counts = (
        read_manifest(spark, warehouse)
        .filter("table_name IS NOT NULL")
        .groupBy("table_name")
        .agg(F.expr("count(*) AS members"))
    )
    row_counts = (
        read_landed(spark, warehouse)
        .groupBy(month_table_name().alias("table_name"))
        .agg(F.expr("count(*) AS row_count"))
    )
    return member_counts.join(row_counts, "table_name", "left").fillna(0, ["row_count"])


def prepare_load(files: DataFrame, manifest: DataFrame) -> TripLoad:
    """Stage and validate the members of ``files`` (``path, source_file``) not in the manifest."""
    pending = stage(list_pending_members(files, manifest), "members").frame
    members = pending.filter("error IS NULL").drop("reason", "error")
    table_names, total_bytes = members.selectExpr(
        "collect_set(table_name)", "coalesce(sum(size_bytes), 0)"
    ).collect()[0]

    workload = Workload.of(files.sparkSession, total_bytes)
    splits = workload.spread(workload.split(members), "table_name")
    blocks = stage(
        read_splits(splits, multiline=False), "blocks", large_rows=True
    ).frame
    validation_results = stage(_validate_lines(blocks), "findings").frame
    split_stats = stage(_aggregate_split_stats(validation_results), "pieces")
    valid_splits = split_stats.frame.filter("error IS NULL").drop("error")
    rejected = (
        validation_results.filter("reason IS NOT NULL")
        .join(valid_splits.select(*_SPLIT_KEY, "lines_before"), _SPLIT_KEY)
        .withColumn("line_no", F.expr("1 + lines_before + line_in_piece"))
        .select(
            *MEMBER_KEY,
            "line_no",
            "reason",
            "expected_fields",
            "found_fields",
            "line_bytes",
        )
    )
    listing_results = pending.withColumn("entry_path", F.array_join("entries", "/"))
    read_results = split_stats.frame.filter("start = 0").selectExpr(
        "*",
        "csv_path AS entry_path",
        "IF(size_bytes = 0, 'empty_member', 'damaged_member') AS reason",
    )
    all_results = listing_results.unionByName(read_results, allowMissingColumns=True)
    failures = all_results.filter("error IS NOT NULL").withColumnRenamed(
        "error", "detail"
    )
    return TripLoad(blocks, split_stats, valid_splits, rejected, failures, table_names)


def land_records(load: TripLoad, warehouse: str) -> None:
    """Append the load's records to their month tables."""
    append_idempotently(
        load,
        load.records(),
        warehouse,
        "trips_raw",
        "record_no",
        MONTH_PARTITION_COLUMNS,
    )


def quarantine_rejected(load: TripLoad, warehouse: str) -> None:
    """Append the load's malformed lines, with their original bytes, to ``trips_rejected``."""
    append_idempotently(load, load.rejected, warehouse, "trips_rejected", "line_no")


def report_unreadable(load: TripLoad, warehouse: str) -> None:
    """Record unreadable archives and members in ``trip_failures``."""
    report_failures(load.failures, warehouse, TRIP_FAILURES_TABLE)


def record_load(load: TripLoad, warehouse: str) -> None:
    """Commit the load's members to the manifest. Failed members stay pending."""
    entries = load.pieces.groupBy(*MEMBER_KEY, "table_name").agg(
        F.expr("sum(row_count) AS row_count"), utc_now().alias("ingested_at")
    )
    append_rows(entries, warehouse, "ingest_manifest")


def append_idempotently(
    load: TripLoad,
    df: DataFrame,
    warehouse: str,
    table_name: str,
    position: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Append a load's rows, skipping any already written by an interrupted run.

    Rows are keyed by member and the ``position`` column. The scan is pruned to those columns and
    the load's month partitions, and the anti join only runs if an earlier run left partial output.
    """
    join_keys = [*MEMBER_KEY, position]
    existing_df = read_if_exists(df.sparkSession, warehouse, table_name, df.schema)
    if existing_df is not None:
        if partition_by:
            existing_df = filter_month_partitions(existing_df, load.table_names)
        members = load.pieces.select(*MEMBER_KEY)
        existing_keys = lookup_join(
            existing_df.select(*join_keys),
            members,
            MEMBER_KEY,
            "semi",
            lookup_bytes=load.checked.bytes,
        )
        if existing_keys.count():
            df = df.join(existing_keys, join_keys, "anti")
    append_rows(df, warehouse, table_name, partition_by)


def _explode_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into lines without validating UTF-8. An empty block yields a null ``line``."""
    return (
        blocks.selectExpr("*", "posexplode_outer(records) AS (place, line_bytes)")
        .withColumn("line", F.expr("string(line_bytes)"))
        .withColumn("line_in_piece", F.expr("records_before + place + 1"))
        .drop("records")
    )


def _validate_lines(blocks: DataFrame) -> DataFrame:
    """Return the malformed lines, plus each block's first row, which holds the block's counts."""
    blocks = blocks.withColumns(
        {"block_lines": F.size("records"), "expected_fields": field_count("header")}
    )
    is_malformed = "line <> '' AND NOT found_fields <=> expected_fields"
    return (
        _explode_lines(blocks)
        .withColumn(
            "found_fields", F.when(F.is_valid_utf8("line"), field_count("line"))
        )
        .withColumn("opens_block", F.expr("nvl(place, 0) = 0"))
        .filter(f"opens_block OR {is_malformed}")
        .withColumn(
            "reason",
            F.expr(
                f"IF({is_malformed}, nvl2(found_fields, 'field_count', 'encoding'), NULL)"
            ),
        )
        .drop("header", "line")
    )


def _aggregate_split_stats(validation_results: DataFrame) -> DataFrame:
    """Return each split's valid record count, line offset, and any member-level error."""
    member_window = "PARTITION BY source_file, csv_path"
    return (
        validation_results.groupBy(*_SPLIT_COLUMNS)
        .agg(
            F.expr("sum(block_lines) FILTER (WHERE opens_block) AS lines"),
            F.expr(
                "sum(filled_records) FILTER (WHERE opens_block) - count(reason) AS row_count"
            ),
            F.expr("max(error) AS piece_error"),
        )
        .selectExpr(
            *_SPLIT_COLUMNS,
            "row_count",
            f"sum(lines) OVER ({member_window} ORDER BY start) - lines AS lines_before",
            f"max(piece_error) OVER ({member_window}) AS error",
        )
    )
