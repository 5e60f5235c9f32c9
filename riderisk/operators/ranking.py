"""Top-k queries with deterministic ordering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, k: int, score_col: str, *tie_breakers: str) -> DataFrame:
    """Return the ``k`` highest-scoring rows, with nulls last and tie-breakers ascending."""
    return df.orderBy(*_sort_order(score_col, tie_breakers)).limit(k)


def ranked_top_rows(
    df: DataFrame, k: int, score_col: str, *tie_breakers: str
) -> DataFrame:
    """Return ``top_rows`` with a leading 1-based ``position`` column."""
    position = F.row_number().over(
        Window.orderBy(*_sort_order(score_col, tie_breakers))
    )
    return top_rows(df, k, score_col, *tie_breakers).select(
        position.alias("position"), "*"
    )


def _sort_order(score_col: str, tie_breakers: tuple[str, ...]) -> list[Column | str]:
    return [F.desc_nulls_last(score_col), *tie_breakers]
