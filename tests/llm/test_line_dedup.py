import random
from fractions import Fraction

import pytest

from riderisk.llm.line_dedup import remove_similar_lines
from riderisk.settings import BROADCAST_BYTES
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    generate_words,
    tokenize,
)
from tests.support import assert_rows, collect_sorted_rows


def brute_force_line_dedup(rows: list[tuple], threshold: str) -> list[tuple]:
    seen, deduped = [], []
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for line_no, words in enumerate(set(tokenize(line)) for line in lines):
            if words and any(
                denominator * len(words & prev) >= numerator * len(words | prev)
                for prev in seen
            ):
                removed.append(line_no)
            seen.append(words)
        retained_lines = [
            line for line_no, line in enumerate(lines) if line_no not in removed
        ]
        deduped.append((doc_id, "\n".join(retained_lines), len(lines), removed))
    return deduped


@pytest.mark.parametrize(
    ("threshold", "block_lines"), [("0.8", 2048), ("0.8", 8), ("0.5", 2048)]
)
def test_similarity_join_matches_brute_force(spark, set_limit, threshold, block_lines):
    if block_lines < 100:
        set_limit(BROADCAST_BYTES, -1)
    rng = random.Random(1)
    base_lines = [
        generate_words(rng, size) for size in (1, 2, 4, 5, 9, 10, 20, 20, 20, 60, 400)
    ]
    lines = [
        " ".join(apply_random_edits(rng, base, rng.randint(0, 1 + len(base) // 3)))
        for base in rng.choices(base_lines, k=700)
    ]
    rows = [(doc_id - 5, "\n".join(lines[doc_id::90])) for doc_id in range(90)]
    deduped = remove_similar_lines(
        documents(spark, rows), float(threshold), block_lines
    )
    expected = brute_force_line_dedup(rows, threshold)
    assert 100 < sum(len(row[3]) for row in expected) < 690
    assert_rows(deduped.select("doc_id", "text", "n_lines", "removed_lines"), expected)


def test_handles_edge_case_rows(spark):
    long_line = " ".join(f"w{i}" for i in range(40_000))
    many_lines = "\n".join(f"line{i}" for i in range(70_000))
    rows = [
        (1, "a b c d\n\n---\nD, C, B, A!\n---\na b c d e\na b c x"),
        (2, None),
        (3, ""),
        (4, "twice over"),
        (4, "twice over"),
        (5, "one version"),
        (5, "another text"),
        (None, "over twice\nnew"),
        (6, long_line),
        (7, f"{long_line} more\nend"),
        (8, f"{many_lines}\nline7"),
    ]
    deduped = remove_similar_lines(
        documents(spark, rows).withColumnRenamed("score", "n_lines")
    )
    assert set(collect_sorted_rows(deduped, *CONFLICTING_COLUMNS[:6])) == {
        ("extra",) * 6
    }
    assert_rows(
        deduped.select("doc_id", "text", "n_lines", "removed_lines"),
        [
            (1, "a b c d\n\n---\n---\na b c x", 7, [3, 5]),
            (2, None, 0, []),
            (3, "", 1, []),
            *[(*row, 1, []) for row in rows[3:7]],
            (None, "new", 2, [0]),
            (6, long_line, 1, []),
            (7, "end", 2, [0]),
            (8, many_lines, 70_001, [70_000]),
        ],
    )


def test_handles_empty_input(spark):
    assert remove_similar_lines(documents(spark, [])).isEmpty()
