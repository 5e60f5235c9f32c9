"""BagMinHash signatures (Ertl, 2018) for texts represented as bags of word shingles.

Each element has one Poisson process per unit weight interval, and each point is assigned to a
random signature component. A bag's signature is the earliest arrival time per component among the
points below its elements' weights. The probability that two bags match in a component is exactly
their weighted Jaccard similarity.

Unit intervals are expanded lazily. A wider interval is treated as a single process and is bisected
only if its first point arrives early enough to affect the signature.
"""

import numpy as np
import pyarrow as pa

from riderisk.llm import arrays
from riderisk.llm.bags import Bags, build_bags
from riderisk.llm.words import split_words

_POINT_BATCH_SIZE = 1 << 16
_COMPONENT_BITS = np.uint64(20)


def shingle_bags(texts: pa.Array, shingle_words: int) -> Bags:
    """Build a bag of lower-case word shingles for each text.

    A text shorter than ``shingle_words`` yields one shingle: all its words, or its raw bytes if it
    has no words.
    """
    words = split_words(texts)
    hashes = words.hashes()
    word_counts = np.diff(words.first)
    remaining = np.repeat(words.first[1:], word_counts) - np.arange(len(hashes))
    shingles = hashes.copy()
    for shift in range(1, shingle_words):
        shingles *= arrays.GOLDEN_GAMMA
        shingles[:-shift] += hashes[shift:] * (remaining[:-shift] > shift)
    sizes = np.maximum(word_counts - shingle_words + 1, 1)
    offsets = arrays.lengths_to_offsets(sizes)
    wordless = np.flatnonzero(word_counts == 0)
    values = np.append(shingles, np.uint64(0))[
        arrays.expand_ranges(words.first[:-1], sizes)
    ]
    values[offsets[wordless]] = arrays.hash_slices(
        words.data, words.text_offsets[wordless], words.text_offsets[wordless + 1]
    )
    return build_bags(arrays.mix64(values), offsets)


def signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Compute the signature of each non-empty bag: the earliest arrival time per component."""
    min_hashes = np.full((len(bags.first) - 1, num_components), np.inf)
    parent_idx = arrays.offsets_to_parent_indices(bags.first)
    # Nearly all bags fill every component by this horizon. The rest retry with it doubled.
    horizon = num_components * (np.log(num_components) + 3) / bags.totals(bags.weights)
    pending = np.arange(len(parent_idx))
    while len(pending):
        bag = parent_idx[pending]
        elements = bags.elements[pending]
        weights = bags.weights[pending]
        element, seed, time = _expand_unit_intervals(elements, weights, horizon[bag])
        _update_min_hashes(min_hashes, bag[element], seed, time, horizon)
        pending = np.flatnonzero((min_hashes.max(axis=1) > horizon)[parent_idx])
        horizon = 2 * horizon
    return min_hashes


def _expand_unit_intervals(
    elements: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, seed and first arrival of each unit interval within the horizon.

    The top-level intervals are (0, 1], (1, 2], (2, 4], (4, 8] and so on. On a split, a random bit
    selects the half that inherits the point; the other half adds an exponential waiting time.
    """
    levels = np.frexp(weights - 1)[1] + 1
    element = np.repeat(np.arange(len(elements)), levels)
    high = 1 << arrays.expand_ranges(np.zeros_like(levels), levels)
    low = high >> 1
    time = np.zeros(len(element))
    resample = np.ones(len(element), bool)
    unit_intervals = []
    while len(element):
        seed = arrays.mix64(
            elements[element] + (low + high).view(np.uint64) * arrays.GOLDEN_GAMMA
        )
        time = time + resample * _to_exponential(seed) / (high - low)
        in_bounds = (time <= horizon[element]) & (low < weights[element])
        is_unit = high - low == 1
        done = np.flatnonzero(in_bounds & is_unit)
        split = np.flatnonzero(in_bounds & ~is_unit)
        unit_intervals.append((element[done], seed[done], time[done]))
        mid = (low[split] + high[split]) // 2
        resample_lower = seed[split] & np.uint64(1) == 0
        element = np.tile(element[split], 2)
        time = np.tile(time[split], 2)
        low = np.append(low[split], mid)
        high = np.append(mid, high[split])
        resample = np.append(resample_lower, ~resample_lower)
    return tuple(map(np.concatenate, zip(*unit_intervals)))


def _update_min_hashes(
    min_hashes: np.ndarray,
    bag: np.ndarray,
    seed: np.ndarray,
    time: np.ndarray,
    horizon: np.ndarray,
) -> None:
    """Sample each interval's process up to its bag's horizon, updating ``min_hashes`` in place."""
    num_components, num_draws = min_hashes.shape[1], 0
    while len(bag):
        count = int(
            np.clip(
                (horizon[bag] - time).mean(), 1, max(1, _POINT_BATCH_SIZE // len(bag))
            )
        )
        seed_offsets = (
            np.arange(num_draws + 1, num_draws + count + 1, dtype=np.uint64)
            * arrays.GOLDEN_GAMMA
        )
        draws = arrays.mix64(seed + seed_offsets[:, None])
        times = np.vstack([time, _to_exponential(draws)])
        np.cumsum(times, axis=0, out=times)
        low_bits = draws - (draws >> _COMPONENT_BITS << _COMPONENT_BITS)
        component = (low_bits * np.uint64(num_components) >> _COMPONENT_BITS).view(
            np.int64
        )
        flat_idx = (bag * num_components + component).ravel()
        np.minimum.at(min_hashes.reshape(-1), flat_idx, times[:-1].ravel())
        active = np.flatnonzero(times[-1] <= horizon[bag])
        bag = bag[active]
        seed = seed[active]
        time = times[-1][active]
        num_draws = num_draws + count


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    return -np.log(((draws >> _COMPONENT_BITS).view(np.int64) + 0.5) / (1 << 44))
