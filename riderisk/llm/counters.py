"""Corpus-wide count aggregation into a fixed-size counter array."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riderisk.llm.arrays import list_array

# Yields (counter indices, increments) pairs.
IncrementFn = Callable[
    [Iterable[pa.RecordBatch]], Iterable[tuple[np.ndarray, np.ndarray | int]]
]

_STRIPES = 256
_STRIPE_SCHEMA = "stripe long, slots array<int>, counts array<long>"


def aggregate_counters(
    df: DataFrame, num_counters: int, increment_fn: IncrementFn
) -> np.ndarray:
    """Sum the increments from all rows into ``num_counters`` counters.

    Each task computes partial counts, which are then merged in parallel by stripe. At most
    ``num_counters`` values are collected to the driver, regardless of input size.
    """

    def sum_counts(increments) -> np.ndarray:
        counts = np.zeros(num_counters, np.int64)
        for slots, amounts in increments:
            np.add.at(counts, slots, amounts)
        return counts

    partial_counts = df.mapInArrow(
        lambda batches: _encode_stripes(sum_counts(increment_fn(batches))),
        _STRIPE_SCHEMA,
    )
    merged_counts = partial_counts.repartition("stripe").mapInArrow(
        lambda stripes: _encode_stripes(sum_counts(_decode_stripes(stripes))),
        _STRIPE_SCHEMA,
    )
    return sum_counts(_decode_stripes(merged_counts.toArrow().to_batches()))


def _encode_stripes(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    slots = np.flatnonzero(counts)
    stripes, starts = np.unique(slots * _STRIPES // len(counts), return_index=True)
    offsets = np.append(starts, len(slots))
    yield pa.record_batch(
        {
            "stripe": stripes,
            "slots": list_array(offsets, slots.astype(np.int32)),
            "counts": list_array(offsets, counts[slots]),
        }
    )


def _decode_stripes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield batch["slots"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
