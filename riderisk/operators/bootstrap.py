"""Bootstrap confidence intervals for the mean of a low-cardinality count column."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.operators.sampling import DEFAULT_SEED


def bootstrap_mean(
    df: DataFrame,
    key_col: str,
    value_col: str,
    num_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute a percentile bootstrap confidence interval for the mean of each group.

    Returns ``<key_col>, n, mean, ci_low, ci_high``. ``key_col`` must be a string column.

    Sampling n rows with replacement is equivalent to one multinomial draw over the distinct
    values. Rows are counted per value first, so resampling cost is independent of the row count.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def bootstrap_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(value_col)
        key = group[key_col][0].as_py()
        values = group[value_col].to_numpy().astype(float)
        counts = group["copies"].to_numpy()
        n = counts.sum()
        rng = np.random.default_rng([seed, zlib.crc32(key.encode())])
        means = rng.multinomial(n, counts / n, size=num_resamples) @ values / n
        low, high = np.quantile(means, quantiles)
        return pa.Table.from_pylist(
            [
                {
                    key_col: key,
                    "n": n,
                    "mean": counts @ values / n,
                    "ci_low": low,
                    "ci_high": high,
                }
            ]
        )

    return (
        df.dropna(subset=[key_col, value_col])
        .groupBy(key_col, value_col)
        .agg(F.expr("count(*) AS copies"))
        .groupBy(key_col)
        .applyInArrow(
            bootstrap_group,
            f"{key_col} string, n long, mean double, ci_low double, ci_high double",
        )
    )
