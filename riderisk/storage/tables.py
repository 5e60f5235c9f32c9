"""Manage named Parquet tables and CSV reports under a base directory.

A write only replaces the target table, never the base directory or anything else in it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import NumericType, StructType

from riderisk.storage.files import resolve_hadoop_path


@dataclass(frozen=True)
class Table:
    """A materialized, file-backed DataFrame that is cheap to reuse and to compute size stats for."""

    frame: DataFrame

    @property
    def rows(self) -> int:
        return self._size.row_count

    @property
    def bytes(self) -> int:
        """Estimated uncompressed size: 8 bytes per value, plus non-numeric values' string size."""
        return self.rows * 8 * (len(self.frame.columns) + 1) + self._size.text_bytes

    @cached_property
    def _size(self) -> Row:
        text_size_exprs = [
            f"coalesce(sum(octet_length(string(`{field.name}`))), 0)"
            for field in self.frame.schema
            if not isinstance(field.dataType, NumericType)
        ]
        text_bytes = " + ".join(text_size_exprs) or "0"
        stats_df = self.frame.selectExpr(
            "count(*) AS row_count", f"{text_bytes} AS text_bytes"
        )
        return stats_df.collect()[0]


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def read_if_exists(
    spark: SparkSession, base_dir: str, name: str, schema: str | StructType
) -> DataFrame | None:
    """Read a table, or return None if it does not exist."""
    location = table_path(base_dir, name)
    filesystem, path = resolve_hadoop_path(spark, location)
    return (
        spark.read.schema(schema).parquet(location) if filesystem.exists(path) else None
    )


def read_or_empty(
    spark: SparkSession, base_dir: str, name: str, schema: str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist."""
    existing_df = read_if_exists(spark, base_dir, name, schema)
    return empty_frame(spark, schema) if existing_df is None else existing_df


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def overwrite_table(df: DataFrame, base_dir: str, name: str) -> Table:
    """Create or replace a table and return a ``Table`` backed by the written files."""
    path = table_path(base_dir, name)
    df.write.parquet(path, mode="overwrite")
    return Table(df.sparkSession.read.schema(df.schema).parquet(path))


def get_or_create_table(df: DataFrame, base_dir: str, name: str) -> Table:
    """Return the existing table, computing and writing ``df`` only if it has no data files yet."""
    existing_df = read_if_exists(df.sparkSession, base_dir, name, df.schema)
    if existing_df is None or not existing_df.inputFiles():
        return overwrite_table(df, base_dir, name)
    return Table(existing_df)


def append_rows(
    df: DataFrame, base_dir: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Append rows to a table, creating it if needed. Existing files are not modified."""
    df.write.parquet(
        table_path(base_dir, name), mode="append", partitionBy=list(partition_by)
    )


def overwrite_partitions(
    df: DataFrame,
    base_dir: str,
    name: str,
    partition_by: Sequence[str],
    *,
    keep_others: bool,
) -> None:
    """Overwrite a partitioned table, or with ``keep_others`` only the partitions in ``df``."""
    writer = df.write.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.parquet(
        table_path(base_dir, name), mode="overwrite", partitionBy=list(partition_by)
    )


def export_ranking(ranking: DataFrame, base_dir: str, name: str) -> None:
    """Write a top-k report as one CSV file with a header, sorted by ``position`` and unrounded."""
    ranking.coalesce(1).sortWithinPartitions("position").write.csv(
        f"{base_dir}/{name}.csv",
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
