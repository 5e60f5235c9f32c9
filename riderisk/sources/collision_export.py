"""Load the city's collision export with strict validation: any error rejects the whole file.

Spark's CSV source maps columns by position across all files, cannot reject an individual file,
and cannot split multiline CSVs. Files are therefore read in splits, using each file's own header.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.functions import parsing
from riderisk.functions.csv_fields import extract_fields_by_header, split_fields
from riderisk.sources.csv_pieces import Workload, read_splits, with_quote_state
from riderisk.sources.failures import COLLISION_FAILURES_TABLE, report_failures
from riderisk.sources.warehouse import filter_geolocated
from riderisk.storage.scratch import stage
from riderisk.storage.tables import Table, overwrite_table

log = logging.getLogger(__name__)

# Maps each collision table column to its CSV header in the export.
COLUMN_HEADERS = {
    "collision_id": "COLLISION_ID",
    "crash_date": "CRASH DATE",
    "crash_second": "CRASH TIME",
    "borough": "BOROUGH",
    "zip_code": "ZIP CODE",
    "latitude": "LATITUDE",
    "longitude": "LONGITUDE",
    "on_street": "ON STREET NAME",
    "cyclist_injured": "NUMBER OF CYCLIST INJURED",
    "cyclist_killed": "NUMBER OF CYCLIST KILLED",
    "factor_1": "CONTRIBUTING FACTOR VEHICLE 1",
    "vehicle_1": "VEHICLE TYPE CODE 1",
}

# Columns without a parser, including ZIP codes, are kept as raw strings.
_PARSERS = {
    "collision_id": partial(parsing.parse_integer, sql_type="BIGINT"),
    "crash_date": parsing.parse_date,
    "crash_second": parsing.parse_second_of_day,
    "latitude": parsing.parse_decimal,
    "longitude": parsing.parse_decimal,
    "cyclist_injured": parsing.parse_integer,
    "cyclist_killed": parsing.parse_integer,
}

# Rejection reasons in priority order. A file is reported with the highest-priority one found in it.
_REASONS = ("missing_header", "field_count", "bad_value")


@dataclass(frozen=True)
class CollisionTables:
    """``raw`` holds all records from accepted files; ``clean`` holds the geolocated crashes."""

    raw: Table
    clean: Table


def load_collisions(files: DataFrame, warehouse: str) -> CollisionTables:
    """Overwrite the ``collisions_all`` and ``collisions`` tables from a ``list_files`` listing.

    In addition to the twelve typed columns, the raw table stores each record's source file, header
    and field values as strings. Rejected files are reported and do not block the remaining files.
    """
    workload, splits = _plan_splits(files)
    errors = _read_export(workload.spread(splits, "path")).withColumn(
        "fault", _first_validation_error()
    )
    file_errors = errors.groupBy("path", "source_file").agg(
        F.expr("min(fault) AS fault")
    )
    rejected = stage(
        file_errors.selectExpr("*", "'' AS entry_path", "fault.*"), "refused-files"
    ).frame
    report_failures(rejected, warehouse, COLLISION_FAILURES_TABLE)

    accepted = _read_export(
        workload.spread(splits.join(rejected, "path", "anti"), "path")
    )
    raw_records = accepted.select(
        "source_file", *COLUMN_HEADERS, "header_names", "cell_values"
    )
    raw = overwrite_table(raw_records, warehouse, "collisions_all")
    geolocated = filter_geolocated(raw.frame).select(*COLUMN_HEADERS)
    clean = overwrite_table(geolocated, warehouse, "collisions")
    log.info("Collisions: %d crashes with a position", clean.rows)
    return CollisionTables(raw, clean)


def _read_export(splits: DataFrame) -> DataFrame:
    """Read records as raw and typed columns. File-level failures produce a row with ``error``."""
    required = f"array{tuple(COLUMN_HEADERS.values())}"
    blocks = (
        read_splits(splits, multiline=True)
        .withColumn("header_names", split_fields("header"))
        .withColumn(
            "missing", F.expr(f"get(array_except({required}, header_names), 0)")
        )
        .withColumn("error", F.expr("nvl(error, 'no column ' || missing)"))
    )
    records = (
        blocks.selectExpr("*", "explode_outer(records) AS record")
        .filter("error IS NOT NULL OR octet_length(record) > 0")
        .withColumn("cell_values", split_fields("string(record)"))
    )
    raw_fields = records.withColumns(
        extract_fields_by_header(
            {f"{column}_text": [header] for column, header in COLUMN_HEADERS.items()}
        )
    )
    return raw_fields.withColumns(
        {
            column: _PARSERS.get(column, F.col)(f"{column}_text")
            for column in COLUMN_HEADERS
        }
    )


def _plan_splits(files: DataFrame) -> tuple[Workload, DataFrame]:
    total_bytes, max_bytes = files.selectExpr(
        "nvl(sum(length), 0)", "nvl(max(length), 0)"
    ).first()
    members = files.selectExpr(
        "path",
        "source_file",
        "length AS size_bytes",
        "CAST(array() AS ARRAY<STRING>) AS entries",
    )
    workload = Workload.of(files.sparkSession, total_bytes)
    splits = workload.split(members)
    if max_bytes > workload.task_bytes:
        splits = stage(
            with_quote_state(workload.spread(splits, "path")), "pieces"
        ).frame
    return workload, splits


def _first_validation_error() -> Column:
    """Build a generator column that emits ``rank, reason, detail`` for invalid records only."""

    def error_sql(reason: str, detail: str) -> str:
        rank = _REASONS.index(reason)
        return (
            f"array(struct({rank} AS rank, '{reason}' AS reason, {detail} AS detail))"
        )

    count_detail = (
        "printf('a record has %d of %d fields', size(cell_values), size(header_names))"
    )
    cases = {
        "size_bytes = 0 OR missing IS NOT NULL": error_sql("missing_header", "error"),
        "error IS NOT NULL": error_sql("field_count", "error"),
        "size(cell_values) <> size(header_names)": error_sql(
            "field_count", count_detail
        ),
        "NOT is_valid_utf8(string(record))": error_sql(
            "bad_value", "'a record is not UTF-8'"
        ),
    }
    for column in _PARSERS:
        detail = f"'bad {COLUMN_HEADERS[column]}: ' || {column}_text"
        cases[f"{column} IS NULL AND {column}_text IS NOT NULL"] = error_sql(
            "bad_value", detail
        )
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases.items()
    )
    return F.explode(F.expr(f"CASE {branches} END"))
