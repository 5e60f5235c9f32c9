"""Normalize landed records from three header formats into a single typed trip schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.functions.csv_fields import extract_fields_by_header
from riderisk.functions.origin import extract_member_month, extract_region, ride_id
from riderisk.functions.parsing import clean_station_id, parse_decimal, parse_time
from riderisk.functions.wallclock import elapsed_seconds

RECORD_KEY = ["source_file", "csv_path", "record_no"]

# Each trip field's legacy, title-case and modern header, in order of precedence.
FIELD_HEADERS = {
    "started_at": ("starttime", "Start Time", "started_at"),
    "ended_at": ("stoptime", "Stop Time", "ended_at"),
    "start_station_name": (
        "start station name",
        "Start Station Name",
        "start_station_name",
    ),
    "start_station_id": ("start station id", "Start Station ID", "start_station_id"),
    "end_station_name": ("end station name", "End Station Name", "end_station_name"),
    "end_station_id": ("end station id", "End Station ID", "end_station_id"),
    "start_lat": ("start station latitude", "Start Station Latitude", "start_lat"),
    "start_lng": ("start station longitude", "Start Station Longitude", "start_lng"),
    "end_lat": ("end station latitude", "End Station Latitude", "end_lat"),
    "end_lng": ("end station longitude", "End Station Longitude", "end_lng"),
    "member_casual": ("usertype", "User Type", "member_casual"),
}

_TIMESTAMP_COLUMNS = ("started_at", "ended_at")
_STATION_ID_COLUMNS = ("start_station_id", "end_station_id")
_COORDINATE_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")


def harmonize(records: DataFrame) -> DataFrame:
    """Convert each record to a trip in the master schema. This projection needs no shuffle.

    Each record is parsed using its own header. Missing or unparseable fields become null. The month
    is 'unknown' if the record's path does not contain one.
    """
    extracted_df = records.select(
        *RECORD_KEY,
        ride_id().alias("ride_id"),
        extract_region("source_file").alias("region"),
        extract_member_month("csv_path").alias("yyyymm"),
        *[
            column.alias(field)
            for field, column in extract_fields_by_header(FIELD_HEADERS).items()
        ],
    )
    typed_df = extracted_df.withColumns(
        {
            **{field: parse_time(f"trim({field})") for field in _TIMESTAMP_COLUMNS},
            **{field: clean_station_id(field) for field in _STATION_ID_COLUMNS},
            **{field: parse_decimal(f"trim({field})") for field in _COORDINATE_COLUMNS},
        }
    )
    return typed_df.withColumn(
        "duration_seconds", elapsed_seconds("started_at", "ended_at")
    )


def summarize_header_drift(records: DataFrame) -> DataFrame:
    """Return member and record counts, missing fields and ambiguous fields per header layout.

    Distinct records are counted in bitmaps of 64 consecutive record numbers, so only one row is
    shuffled per 64 records.
    """
    return (
        records.groupBy(
            "header_names", "source_file", "csv_path", F.shiftright("record_no", 6)
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(record_no & 63))) AS seen"))
        .groupBy(
            F.expr("array_join(header_names, ',') AS header"), "source_file", "csv_path"
        )
        .agg(
            F.expr("sum(bit_count(seen)) AS records"),
            F.expr("min(header_names) AS names"),
        )
        .groupBy("header")
        .agg(
            F.expr("count(*) AS members"),
            F.expr("sum(records) AS records"),
            _fields_by_header_count("min(names)", "= 0").alias("missing_fields"),
            _fields_by_header_count("min(names)", "> 1").alias("ambiguous_fields"),
        )
    )


def _fields_by_header_count(header_expr: str, count_condition: str) -> Column:
    field_exprs = [
        f"IF(size(array_intersect({header_expr}, array{headers})) {count_condition}, '{field}', NULL)"
        for field, headers in sorted(FIELD_HEADERS.items())
    ]
    return F.expr(f"concat_ws(',', {', '.join(field_exprs)})")
