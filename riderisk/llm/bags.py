"""Multisets (bags) of hashed elements in flat arrays, with exact Jaccard verification."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from riderisk.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
)


class Bags(NamedTuple):
    """A batch of multisets. Bag ``b`` is ``elements[first[b]:first[b + 1]]``, sorted ascending."""

    elements: np.ndarray
    weights: np.ndarray
    first: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-element values by bag. Unsigned sums wrap on overflow."""
        prefix_sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
        return np.diff(prefix_sums[self.first])

    def as_sets(self) -> "Bags":
        return self._replace(weights=np.ones_like(self.weights))


def build_bags(values: np.ndarray, offsets: np.ndarray) -> Bags:
    """Build one bag from each slice of ``values`` delimited by ``offsets``."""
    parent_idx = offsets_to_parent_indices(offsets).astype(
        np.min_scalar_type(len(offsets))
    )
    order = np.argsort(values)
    values = values[order[np.argsort(parent_idx[order], kind="stable")]]
    starts = np.flatnonzero(run_start_mask(parent_idx, values))
    return Bags(
        values[starts],
        np.diff(starts, append=len(values)),
        np.searchsorted(starts, offsets),
    )


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so that 4/5 meets 0.8 without float error."""
    if not 0.001 <= threshold <= 1:
        raise ValueError("A similarity threshold must lie between 0.001 and 1.")
    return Fraction(threshold).limit_denominator(10_000)


class JaccardVerifier:
    """Checks bag pairs against a weighted Jaccard threshold: sum(min weight) / sum(max weight)."""

    def __init__(self, bags: Bags, threshold: Fraction):
        self._bags, self._threshold = bags, threshold
        self._sizes = bags.totals(bags.weights)
        self._numbers = np.unique(bags.elements, return_inverse=True)[1]
        self._keys = offsets_to_parent_indices(bags.first) << 32 | self._numbers

    def passes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        _, weights, offsets = self._bags
        lengths = offsets[right + 1] - offsets[right]
        right_idx = expand_ranges(offsets[right], lengths)
        probe_keys = np.repeat(left, lengths) << 32 | self._numbers[right_idx]
        left_idx = np.minimum(self._keys.searchsorted(probe_keys), len(self._keys) - 1)
        min_weights = np.minimum(weights[left_idx], weights[right_idx]) * (
            self._keys[left_idx] == probe_keys
        )
        intersection = np.diff(
            lengths_to_offsets(min_weights)[lengths_to_offsets(lengths)]
        )
        union = self._sizes[left] + self._sizes[right] - intersection
        return (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )
