"""Deterministic hash-based sampling.

``DataFrame.sample`` depends on how the rows are partitioned and ordered. These samples depend
only on a unique key, so a retried task or a rewritten table yields the same rows.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.storage.scratch import stage

DEFAULT_SEED = 42


def uniform_draw(key: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash each key to a uniform value in [0, 1) that is independent across seeds."""
    return F.expr(f"shiftrightunsigned(xxhash64({seed:d}, {key}), 11) / {1 << 53}")


def sample_fraction(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row independently with probability ``fraction``."""
    return df.filter(uniform_draw(key, seed) < fraction)


def sample_rows(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest hash values. A plain top-k would send ``size`` rows from every
    partition to one task, so the input is prefiltered to slightly more rows than are needed.
    """
    total_rows = df.count()
    if total_rows <= size:
        return df
    fraction = (size + 5 * math.sqrt(size) + 1) / total_rows
    while (
        candidates := stage(sample_fraction(df, key, fraction, seed), "sample")
    ).rows < size:
        fraction *= 2
    return candidates.frame.orderBy(uniform_draw(key, seed), key).limit(size)
