import random

import pytest
from pyspark.sql import functions as F

from riderisk.llm.hamming_search import nearest_codes, sign_code
from tests.support import assert_rows, frame

CODES_SCHEMA = "id long, code binary"


def brute_force_knn(codes: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query_code in set(queries):
        distances = [
            ((int.from_bytes(code) ^ int.from_bytes(query_code)).bit_count(), code_id)
            for code_id, code in set(codes)
            if code
            and query_code
            and len(code) == len(query_code)
            and None not in (code_id, query_id)
        ]
        nearest = enumerate(sorted(distances)[:k], 1)
        results += [
            (query_id, rank, code_id, distance) for rank, (distance, code_id) in nearest
        ]
    return results


@pytest.mark.parametrize("width", [1, 5, 8, 16])
def test_search_matches_brute_force(spark, width):
    rng = random.Random(width)
    shared_code = rng.randbytes(width)
    codes = [
        (n, shared_code if n % 3 == 0 else rng.randbytes(width))
        for n in range(-9, 3000)
    ]
    queries = [*codes[::100], (9999, bytes(width))]
    result = nearest_codes(
        frame(spark, CODES_SCHEMA, codes),
        frame(spark, CODES_SCHEMA, queries),
        7,
        500,
        4,
    )
    assert_rows(result, brute_force_knn(codes, queries, 7))


def test_handles_edge_case_rows(spark):
    rows = [(1, b"ab"), (1, b"ab"), (2, b"\x9e\x9d"), (3, b"abc")]
    rows += [(4, None), (5, b""), (None, b"ab")]
    codes = frame(spark, CODES_SCHEMA, rows).withColumns(
        {"shard": F.lit("x"), "rank": F.lit("x")}
    )
    assert_rows(nearest_codes(codes, codes), brute_force_knn(rows, rows, 10))
    assert nearest_codes(codes.limit(0), codes).isEmpty()
    assert nearest_codes(codes, codes.limit(0)).isEmpty()


def test_sign_codes(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), 2.0, 2.0, 2.0, 3.0],
        [-1.0] * 8,
        [],
        None,
    ]
    encoded = frame(spark, "v array<float>", zip(vectors)).select(sign_code(F.col("v")))
    assert_rows(encoded, [(b"\x87\x80",), (b"\0",), (None,), (None,)])
