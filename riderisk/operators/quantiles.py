"""Exact quantiles of groups too large for one task.

Spark's ``percentile`` collects all distinct values of a group in one task. Here a histogram
identifies the narrow ranges containing the target ranks. Ranges that are still too large are
bucketed again, and only the values in the final ranges are shuffled and sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.operators.joins import lookup_join
from riderisk.settings import ROWS_PER_TASK
from riderisk.storage.scratch import stage
from riderisk.storage.tables import Table

_NUM_BUCKETS = 1024


def exact_quantiles(
    values: DataFrame, probabilities: Sequence[float], low: float, high: float
) -> DataFrame:
    """Return linearly interpolated quantiles of ``value`` per ``key`` as ``key, n, p, quantile``.

    Neither input column may be null. ``low`` and ``high`` are approximate bounds; values outside
    them only require extra passes.
    """
    max_rows = ROWS_PER_TASK.get(values.sparkSession)
    # A range is identified by its key and ``below``, the count of that key's values below it.
    candidates = values.selectExpr(
        "key",
        "value",
        "0L AS below",
        "0L AS n",
        f"{low!r}D AS low",
        f"{high!r}D AS high",
    )
    while True:
        ranges, candidates = _narrow_ranges(candidates, probabilities)
        if ranges.filter(f"size > {max_rows} AND low < high").isEmpty():
            return _interpolate(candidates, ranges)
        candidates = stage(candidates, "quantile-candidates").frame


def table_quantile(table: Table, column: str, probability: float) -> float | None:
    """Return a column's exact, linearly interpolated quantile, or None if empty or all null."""
    values = table.frame.selectExpr("true AS key", f"{column} AS value").dropna()
    if table.rows <= ROWS_PER_TASK.get(values.sparkSession):
        return values.agg(F.percentile("value", probability)).collect()[0][0]
    low, high = values.selectExpr("min(value)", "max(value)").collect()[0]
    if low is None:
        return None
    return exact_quantiles(values, [probability], low, high).collect()[0]["quantile"]


def _narrow_ranges(
    candidates: DataFrame, probabilities: Sequence[float]
) -> tuple[DataFrame, DataFrame]:
    """Split each range into buckets; return those containing a target rank, and their values."""
    bucketed = candidates.withColumn(
        "bucket", F.expr(f"coalesce(width_bucket(value, low, high, {_NUM_BUCKETS}), 0)")
    ).withColumnRenamed("below", "parent")
    target_ranks = f"""flatten(transform(
        array({", ".join(f"{p!r}D" for p in probabilities)}),
        p -> array(struct(p AS p, floor(p * (n - 1)) AS rank),
                   struct(p AS p, ceil(p * (n - 1)) AS rank))))"""
    buckets = (
        bucketed.groupBy("key", "parent", "n", "bucket")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .withColumn("n", F.expr("greatest(n, sum(size) OVER (PARTITION BY key))"))
        .withColumn(
            "below",
            F.expr(
                "parent + sum(size) OVER (PARTITION BY key, parent ORDER BY bucket) - size"
            ),
        )
        .withColumn(
            "wanted",
            F.expr(
                f"filter({target_ranks}, w -> w.rank - below BETWEEN 0 AND size - 1)"
            ),
        )
    )
    ranges = stage(buckets.filter("array_size(wanted) > 0"), "quantile-ranges")
    narrowed = lookup_join(
        bucketed.select("key", "value", "parent", "bucket"),
        ranges.frame.drop("wanted"),
        ["key", "parent", "bucket"],
        "inner",
        lookup_bytes=ranges.bytes,
    )
    return ranges.frame, narrowed.select("key", "value", "below", "n", "low", "high")


def _interpolate(candidates: DataFrame, ranges: DataFrame) -> DataFrame:
    cumulative_count = (
        "below + sum(copies) OVER (PARTITION BY key, below ORDER BY value)"
    )
    fraction = "p * (n - 1) - floor(p * (n - 1))"
    return (
        candidates.groupBy("key", "below", "value")
        .agg(F.expr("count(*) AS copies"))
        .withColumn("through", F.expr(cumulative_count))
        .join(
            ranges.selectExpr("key", "below", "n", "inline(wanted)"), ["key", "below"]
        )
        .filter("rank >= through - copies AND rank < through")
        .groupBy("key", "n", "p")
        .agg(
            F.expr(f"min(value) + (max(value) - min(value)) * ({fraction}) AS quantile")
        )
    )
