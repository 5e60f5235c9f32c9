"""Skew-tolerant joins between a large fact table and a smaller lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from riderisk.settings import BROADCAST_BYTES, ROWS_PER_TASK
from riderisk.storage.scratch import stage

# Cap the number of salted keys to bound their broadcast size. Any other key accounts for less than
# 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    lookup_bytes: int,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join that tolerates key skew in ``facts``.

    ``lookup_bytes`` is an upper bound on the size of ``lookup``. A lookup within the broadcast
    threshold is broadcast to avoid shuffling ``facts``. Larger ones fall back to ``salted_join``.
    """
    if lookup_bytes <= BROADCAST_BYTES.get(facts.sparkSession):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    rows_per_task: int = 0,
) -> DataFrame:
    """Run a sort-merge join, salting each hot key in proportion to its row count.

    Rows in ``facts`` are counted per key first. Only lookup rows with hot keys are replicated.
    Set ``rows_per_task`` to override the session limit when joined rows are large. Streaming input
    cannot be counted in advance, so it is joined without salting, one bounded batch at a time.
    """
    keys = list(on)
    if facts.isStreaming:
        return facts.join(lookup.hint("merge"), keys, how)
    row_limit = rows_per_task or ROWS_PER_TASK.get(facts.sparkSession)
    required_salts = F.ceil(F.count("*") / row_limit).alias("_salts")
    skewed_keys = facts.groupBy(*keys).agg(required_salts).filter("_salts > 1")
    top_skewed_keys = skewed_keys.orderBy(F.desc("_salts")).limit(_MAX_HOT_KEYS)
    hot_keys = stage(top_skewed_keys, "hot-keys")
    if not hot_keys.rows:
        return facts.join(lookup.hint("merge"), keys, how)

    num_salts = F.coalesce("_salts", F.lit(1))
    # Use a hash rather than a random salt so that task retries are deterministic.
    hash_cols = [
        f"`{col.name}`" for col in facts.schema if isinstance(col.dataType, AtomicType)
    ]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), num_salts)
    salted_facts = facts.join(F.broadcast(hot_keys.frame), keys, "left").withColumn(
        "_salts", salt
    )
    salted_lookup = lookup.join(F.broadcast(hot_keys.frame), keys, "left").withColumn(
        "_salts", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(salted_lookup.hint("merge"), [*keys, "_salts"], how).drop(
        "_salts"
    )
