"""Helpers for building small test DataFrames and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riderisk import schemas

NOON = datetime(2021, 6, 7, 12)

_TRIP_DEFAULTS = {
    "region": "NYC",
    "yyyymm": "202106",
    "started_at": NOON,
    "ended_at": NOON + timedelta(minutes=10),
    "start_station_name": "A",
    "end_station_name": "B",
    "start_lat": 40.75,
    "start_lng": -73.99,
    "end_lat": 40.76,
    "end_lng": -73.98,
    "member_casual": "member",
}

_CRASH_DEFAULTS = {
    "crash_date": date(2021, 6, 7),
    "crash_second": 12 * 3600,
    "latitude": 40.75,
    "longitude": -73.99,
    "cyclist_injured": 0,
    "cyclist_killed": 0,
}


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing fields with null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_trips(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a trips DataFrame, with rows defaulting to a trip from A to B on a Monday at noon."""
    records = [
        {"ride_id": f"ride-{i}", **_TRIP_DEFAULTS, **row} for i, row in enumerate(rows)
    ]
    return frame(spark, schemas.TRIPS_SCHEMA, records)


def make_crashes(
    spark: SparkSession, rows: Iterable[dict], schema: str = schemas.COLLISIONS_SCHEMA
) -> DataFrame:
    """Create a crashes DataFrame, with rows defaulting to station A, Monday noon and no casualties."""
    records = [
        {"collision_id": i, **_CRASH_DEFAULTS, **row} for i, row in enumerate(rows, 1)
    ]
    return frame(spark, schema, records)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(map(tuple, expected))
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} != {expected_row}"


def snapshot_data_files(directory: Path) -> set[tuple[Path, int]]:
    """Return the path and modification time of each Parquet part file under a directory."""
    files = {
        (path, path.stat().st_mtime_ns) for path in directory.rglob("part-*.parquet")
    }
    assert files
    return files


def run_duckdb_query(query: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def fetch_duckdb_rows(query: str, data_dir: Path | str) -> list[tuple]:
    """Return the rows from ``run_duckdb_query`` as tuples, preserving query order."""
    return _to_tuples(run_duckdb_query(query, data_dir))


def assert_matches_sql(df: DataFrame, query: str, data_dir: Path | str) -> None:
    """Assert that a DataFrame's column names, column types and rows match a DuckDB query result."""
    expected = run_duckdb_query(query, data_dir)
    actual_columns = [
        (field.name, _normalize_type(field.type))
        for field in to_arrow_schema(df.schema)
    ]
    expected_columns = [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert_rows(df, _to_tuples(expected), 1e-6)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_type(column_type: pa.DataType) -> str:
    return "list" if pa.types.is_list(column_type) else str(column_type)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first so that floating-point error does not change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        float_key = [(1, value) if isinstance(value, float) else (0,) for value in row]
        return exact_key, float_key

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected
