"""Histograms and kernel density estimates over pre-aggregated value counts.

The input has one row per distinct ``value`` with its ``weight``, over a domain of bounded size
such as the seconds of an hour or the days of a calendar. The cost of these steps therefore does
not grow with the number of observations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(counts: DataFrame, bins: int, margin: int) -> DataFrame:
    """Compute an equal-width histogram of integer values, returning ``bin, lo, hi, weight``.

    Binning uses integer arithmetic, so a value on an edge always falls in the upper bin; the last
    bin includes its upper edge. If all values are equal, the range extends ``margin`` on each side.
    """
    binned = (
        counts.selectExpr(
            "*", "min(value) OVER () AS least", "max(value) OVER () AS most"
        )
        .selectExpr(
            "*",
            f"IF(least = most, least - {margin}, least) AS low",
            f"IF(least = most, 2 * {margin}, most - least) AS span",
        )
        .withColumn(
            "bin", F.expr(f"int(least((value - low) * {bins} DIV span + 1, {bins}))")
        )
    )
    return (
        binned.groupBy("low", "span", "bin")
        .agg(F.expr("sum(weight) AS weight"))
        .groupBy("low", "span")
        .agg(F.expr("map_from_entries(collect_list(struct(bin, weight))) AS filled"))
        .withColumn("bin", F.expr(f"explode(sequence(1, {bins}))"))
        .selectExpr(
            "bin",
            f"low + span * (bin - 1) / {bins} AS lo",
            f"low + span * bin / {bins} AS hi",
            "coalesce(filled[bin], 0) AS weight",
        )
    )


def kernel_density(
    counts: DataFrame,
    num_points: int,
    group_cols: Sequence[str] = (),
    bandwidth_scale: float = 1.0,
    overhang: float = 0.0,
) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate per group on an evenly spaced grid.

    Returns ``*group_cols, point, x, density``. The bandwidth follows Scott's rule, multiplied by
    ``bandwidth_scale``, and the grid extends ``overhang`` bandwidths beyond the data range. Groups
    with zero variance are omitted.
    """
    window = f"OVER (PARTITION BY {', '.join(group_cols)})" if group_cols else "OVER ()"
    stddev = f"sqrt(sum(weight * pow(value - mean, 2)) {window} / (n - 1))"
    return (
        counts.selectExpr(
            "*",
            f"sum(weight) {window} AS n",
            f"sum(weight * value) {window} / sum(weight) {window} AS mean",
            f"min(value) {window} AS least",
            f"max(value) {window} AS most",
        )
        .filter("least < most")
        .withColumn("h", F.expr(f"{bandwidth_scale!r}D * {stddev} * pow(n, -0.2D)"))
        .selectExpr(
            "*",
            f"least - {overhang!r}D * h AS first_x",
            f"most + {overhang!r}D * h AS last_x",
            f"explode(sequence(0, {num_points - 1})) AS point",
        )
        .withColumn(
            "x", F.expr(f"first_x + (last_x - first_x) * point / {num_points - 1}")
        )
        .groupBy(*group_cols, "point", "x")
        .agg(F.expr("""
                sum(weight * exp(-pow((x - value) / h, 2) / 2) / (n * h * sqrt(2 * pi())))
                AS density
            """))
    )
