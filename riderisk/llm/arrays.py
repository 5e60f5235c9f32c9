"""NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# LOW_BYTES[n] keeps the first n bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All the integers of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """A mask of the rows that differ from the row before."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def index_within_run(heads: np.ndarray) -> np.ndarray:
    """Number the rows of each run from 0, given ``run_heads``."""
    index = np.arange(len(heads))
    return index - np.maximum.accumulate(np.where(heads, index, 0))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the maximal runs of True."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def split_by_budget(weights: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence into ranges that exceed the budget by at most their last element."""
    heads = np.flatnonzero(run_start_mask(lengths_to_offsets(weights)[:-1] // budget))
    return pairwise([*heads.tolist(), len(weights)])


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings, end to end with eight zeros after, and their offsets. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    used = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return np.concatenate([used, np.zeros(8, np.uint8)]), offsets - offsets[0]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view of ``flat_bytes`` that gives the eight bytes from any position as one integer."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of ``flat_bytes``. Short slices are hashed all at once."""
    view = sliding_uint64_view(data)
    lengths = ends - starts
    head = view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(head + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    live = np.flatnonzero((lengths > 8) & (lengths <= 32))
    for done in (8, 16, 24):
        left = lengths[live] - done
        following = view[starts[live] + done] & LOW_BYTE_MASKS[np.minimum(left, 8)]
        hashes[live] = mix64(hashes[live] ^ following)
        live = live[left > 8]
    long = np.flatnonzero(lengths > 32)
    memory = memoryview(data)
    slices = map(
        memory.__getitem__, map(slice, starts[long].tolist(), ends[long].tolist())
    )
    hashes[long] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, slices), np.uint64, len(long)
    )
    return hashes


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow list column from flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and their offsets. Null is empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``budget`` bytes of text, so that work arrays stay small."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_by_budget(sizes, budget):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Re-cut batches sorted by an integer key so that no group is split between two of them.

    Callers bound their groups. Small batches are put together until they have ``rows`` rows.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut and sum(map(len, held)) + cut >= rows:
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if any(map(len, held)):
        yield pa.concat_batches(held)
