import random
import re
from collections import Counter
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from riderisk.llm.anchors import find_anchors
from riderisk.llm.arrays import flatten_strings
from riderisk.llm.repeats import remove_repeats
from riderisk.llm.suffix_array import rank_suffixes, with_preceding_suffix
from tests.llm.corpus import documents, apply_random_edits, generate_words
from tests.support import frame


def brute_force_remove_repeats(rows: list[tuple], min_bytes: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        raw[pos : pos + min_bytes]
        for _, raw in texts
        for pos in range(len(raw) - min_bytes + 1)
    )
    results = Counter()
    for doc_id, raw in texts:
        keep_mask = bytearray([1] * len(raw))
        for pos in range(len(raw) - min_bytes + 1):
            if window_counts[raw[pos : pos + min_bytes]] > 1:
                keep_mask[pos : pos + min_bytes] = bytes(min_bytes)
        removed_spans = tuple(run.span() for run in re.finditer(b"\0+", keep_mask))
        results[doc_id, len(raw), removed_spans, bytes(compress(raw, keep_mask))] += 1
    return results


def run_remove_repeats(spark, rows: list[tuple], min_bytes: int) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in remove_repeats(documents(spark, rows), min_bytes).collect()
    )


@given(st.lists(st.text("ab", max_size=90), max_size=4), st.integers(1, 16))
def test_each_window_maps_to_one_anchor_near_its_start(texts, max_distance):
    data, offsets = flatten_strings(pa.array(texts, pa.string()))
    positions, _, first_starts, last_starts = find_anchors(
        data, offsets, max_distance, 40
    )
    window_starts = [
        start
        for low, high in zip(first_starts, last_starts)
        for start in range(low, high + 1)
    ]
    assert window_starts == [
        start for low, end in pairwise(offsets) for start in range(low, end - 39)
    ]
    assert np.all(
        (positions - first_starts)[first_starts <= last_starts] < max_distance
    )


def test_ranks_suffixes_lexicographically(spark):
    rng = random.Random(4)
    strings = [rng.choices([0, 1, 1 << 62], k=rng.randint(1, 26)) for _ in range(40)]
    strings += [strings[0], [0] * 26, [0] * 25, [0, 1] * 12, [7]]
    rows = [
        (string_id, *item)
        for string_id, symbols in enumerate(strings)
        for item in enumerate(symbols)
    ]
    ranked_df = rank_suffixes(
        frame(spark, "string_id long, position long, symbol long", rows)
    )
    actual = (
        with_preceding_suffix(ranked_df, ["string_id", "position"])
        .orderBy("rank")
        .collect()
    )
    expected = sorted(
        (row[:2] for row in rows), key=lambda s: (strings[s[0]][s[1] :], -s[0])
    )
    assert [(row.string_id, row.position) for row in actual] == expected
    assert [row.preceding for row in actual] == [None, *expected[:-1]]


def test_repeat_boundaries_match_brute_force(spark):
    rng = random.Random(5)

    def generate_noise(max_length: int) -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, max_length)))

    passages = [
        " ".join(generate_words(rng, 30, "bb"))[:size] for size in range(24, 70, 3)
    ]
    texts = [
        generate_noise(14) + rng.choice(passages) + generate_noise(14)
        for _ in range(900)
    ]
    base_words = generate_words(rng, 900)
    texts += [" ".join(apply_random_edits(rng, base_words, 60)) for _ in range(4)]
    texts += ["z" * 50, "y" * 51, "xw" * 40, generate_noise(3000)]
    repeated_words = [
        f"{word} "
        for word in generate_words(rng, 150)
        for _ in range(rng.randint(1, 3))
    ]
    texts += [
        generate_noise(3) + word * rng.randint(2, 12) + generate_noise(9)
        for word in repeated_words
    ]
    rows = list(enumerate(texts))
    assert run_remove_repeats(spark, rows, 50) == brute_force_remove_repeats(rows, 50)


def test_handles_edge_case_rows(spark):
    rng = random.Random(6)
    text_a, text_b, text_c, long_text = (
        " ".join(generate_words(rng, size)) for size in (99, 99, 99, 30_000)
    )
    rows = [
        *enumerate(
            [
                None,
                "",
                "short",
                "short",
                text_a[:399],
                text_a[:399],
                text_b[:400],
                text_b[:400],
            ]
        ),
        *[(8, text_c[:200]), (9, text_c[200:400]), (10, text_c[:400])],
        *[(11, long_text), (12, f"é{long_text[70_000:79_000]}é"), (13, "-" * 5000)],
        *[
            (14, text_a[::-1]),
            (14, text_a[::-1]),
            (15, text_b[::-1]),
            (15, text_c[::-1]),
            (None, text_b[::-1]),
        ],
    ]
    assert run_remove_repeats(spark, rows, 400) == brute_force_remove_repeats(rows, 400)


def test_handles_empty_input(spark):
    assert not run_remove_repeats(spark, [], 400)
