"""Tokenize a batch of texts into lowercase words without allocating a Python object per word."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riderisk.llm.arrays import (
    expand_ranges,
    flatten_strings,
    hash_slices,
    find_true_runs,
)


class Words(NamedTuple):
    """Word spans for a batch of texts. Text ``t`` contains words ``first[t]:first[t + 1]``."""

    data: np.ndarray  # Lowercased UTF-8 texts, each terminated by a newline.
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)


def split_words(texts: pa.Array, categories: str = "LMN") -> Words:
    """Find maximal runs of the Unicode major ``categories`` (default: letters, marks, numbers)."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = flatten_strings(pc.binary_join_element_wise(lowercased, "", "\n"))
    starts, ends = find_true_runs(category_mask(data, categories))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def category_mask(data: np.ndarray, categories: str) -> np.ndarray:
    """Return a mask of the UTF-8 bytes whose characters are in the Unicode major ``categories``."""

    def match_categories(code_points) -> list[bool]:
        return [
            unicodedata.category(chr(code_point))[0] in categories
            for code_point in code_points
        ]

    ascii_table = bytes(match_categories(range(128))) + bytes(128)
    mask = np.frombuffer(bytearray(data).translate(ascii_table), bool)
    lead_positions = np.flatnonzero(data >= 0xC0)
    code_points = pa.array(decode_code_points(data, lead_positions)).dictionary_encode()
    lead_positions = lead_positions[
        np.array(match_categories(code_points.dictionary.to_pylist()), bool)[
            code_points.indices.to_numpy()
        ]
    ]
    mask[expand_ranges(lead_positions, _utf8_widths(data[lead_positions]))] = True
    return mask


def decode_code_points(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Decode the UTF-8 characters that start at the given byte positions."""
    lead_bytes = data[positions].astype(np.int64)
    widths = _utf8_widths(lead_bytes)
    code_points = np.where(widths == 1, lead_bytes, lead_bytes & (0x7F >> widths))
    for offset in (1, 2, 3):
        code_points = np.where(
            widths > offset,
            code_points << 6 | data[positions + offset] & 0x3F,
            code_points,
        )
    return code_points


def _utf8_widths(lead_bytes: np.ndarray) -> np.ndarray:
    return (
        1
        + (lead_bytes >= 0xC0).astype(np.int64)
        + (lead_bytes >= 0xE0)
        + (lead_bytes >= 0xF0)
    )
