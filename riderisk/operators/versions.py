"""Deduplication to the latest version of each record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_versions(
    df: DataFrame, key_cols: Sequence[str], version_expr: str
) -> DataFrame:
    """Return the row with the highest ``version_expr`` for each key.

    Versions must be non-null, and rows with the same key and version must be exact duplicates.
    Unlike a window, ``max_by`` partially aggregates before the shuffle, so hot keys cause no skew.
    """
    value_cols = [column for column in df.columns if column not in key_cols]
    agg_exprs = [
        F.expr(f"max_by({column}, {version_expr}) AS {column}") for column in value_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs).select(*df.columns)
