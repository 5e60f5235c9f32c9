"""Content-defined anchors, which fall at the same offsets in every copy of a long string.

A position is an anchor if the minimum 8-byte n-gram hash over ``[position, position + reach]``
occurs at either endpoint, so selection depends only on local content. Any ``reach`` consecutive
positions contain an anchor, provided ``2 * reach + 7`` bytes are available from the first one.
"""

from typing import NamedTuple

import numpy as np

from riderisk.llm.arrays import GOLDEN_GAMMA, sliding_uint64_view

GRAM_BYTES = 8


class Anchors(NamedTuple):
    """Anchor positions in a flattened text buffer, and the windows assigned to each anchor.

    Each window is assigned to the first anchor it contains. ``first_window`` to ``last_window`` is
    the inclusive range of window start positions, which can be empty near the end of a text.
    """

    at: np.ndarray
    text: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, reach: int, window_bytes: int
) -> Anchors:
    """Find the anchors in ``flatten_strings`` output, for windows of ``window_bytes`` bytes."""
    hashes = (sliding_uint64_view(data) * GOLDEN_GAMMA >> np.uint64(32)).astype(
        np.uint32
    )
    rolling_min, span = hashes, 1
    while span <= reach:
        step = min(span, reach + 1 - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step
    positions = np.flatnonzero(
        (rolling_min == hashes[:-reach]) | (rolling_min == hashes[reach:])
    )
    text_idx = offsets.searchsorted(positions, "right") - 1
    in_bounds = positions + reach + GRAM_BYTES <= offsets[text_idx + 1]
    positions = positions[in_bounds]
    text_idx = text_idx[in_bounds]
    first_window = np.maximum(np.append(0, positions + 1)[:-1], offsets[text_idx])
    return Anchors(
        positions,
        text_idx,
        first_window,
        np.minimum(positions, offsets[text_idx + 1] - window_bytes),
    )
