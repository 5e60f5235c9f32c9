"""Property-based tests for executor-side helpers, run without Spark."""

import csv
import io
import math
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riderisk.operators.box_counts import _TASK_KEYS, _count_shard
from riderisk.operators.graph.routing import _UNREACHABLE_COST, _Network
from riderisk.sources import csv_pieces
from riderisk.storage import listing
from tests import brute_force
from tests.deliveries import write_files

deterministic_settings = settings(
    max_examples=200, derandomize=True, database=None, deadline=None
)

nodes = st.integers(-3, 8)
degrees = st.integers(-4, 12).map(float)
weights = st.integers(1, 9)


def table(rows: list[tuple], **column_types: str) -> pa.Table:
    schema = pa.schema(list(column_types.items()))
    return pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)


def read_records_by_split(
    content: bytes, num_splits: int, block_bytes: int
) -> list[list[str]]:
    """Read CSV content split by split, as tasks would, and return parsed rows after the header."""
    split_size, records, in_quotes = math.ceil(len(content) / num_splits), [], False
    with patch.multiple(
        csv_pieces, _BLOCK_BYTES=block_bytes, open_file=lambda _: io.BytesIO(content)
    ):
        for start in range(0, split_size * num_splits, split_size):
            split = {
                "path": "",
                "start": start,
                "stop": start + split_size,
                "size_bytes": len(content),
            }
            split["in_quotes"] = in_quotes
            for block in csv_pieces._read_piece(
                io.BytesIO(content), split, multiline=True
            ):
                records += [record.decode() for record in block["records"] if record]
            in_quotes = csv_pieces._get_end_quote_states(split)[in_quotes]
    return [next(csv.reader([record])) for record in records]


@deterministic_settings
@given(
    st.lists(st.tuples(degrees, degrees, weights)), st.lists(st.tuples(*[degrees] * 4))
)
def test_count_shard_sums_weights_per_box(points, boxes):
    columns = dict.fromkeys(
        ["min_lat", "max_lat", "min_lng", "max_lng", *_TASK_KEYS], "double"
    )
    actual = _count_shard(
        table(boxes, **columns),
        table(points, latitude="double", longitude="double", weight="int64"),
    )
    assert actual.column(0).to_pylist() == [
        sum(
            weight
            for lat, lng, weight in points
            if south <= lat <= north and west <= lng <= east
        )
        for south, north, west, east in boxes
    ]


@deterministic_settings
@given(
    st.lists(st.tuples(nodes, nodes, st.integers(0, 3)), max_size=40),
    st.sets(nodes, min_size=1),
)
def test_network_computes_shortest_path_costs(edges, origins):
    origin_ids = np.array(list(origins))
    network = _Network.of(
        table(edges, src="int64", dst="int64", cost="int64"), origin_ids
    )
    for origin, costs in zip(
        origins, network.costs_from(network.nodes.searchsorted(origin_ids))
    ):
        expected = brute_force.shortest_paths(
            brute_force.build_adjacency_list(edges), origin
        )
        actual = {
            node: cost
            for node, cost in zip(network.nodes, costs)
            if cost < _UNREACHABLE_COST
        }
        assert actual == {node: cost for node, (cost, _) in expected.items()}


@deterministic_settings
@given(
    st.lists(st.tuples(*[st.text('a,"\r\n', max_size=5)] * 2), min_size=1),
    st.integers(1, 12),
)
def test_csv_records_round_trip_for_any_split_size(rows, num_splits):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        list(
            map(tuple, read_records_by_split(buffer.getvalue().encode(), num_splits, 7))
        )
        == rows[1:]
    )


@settings(deterministic_settings, max_examples=1000)
@given(st.text('a,"\n', min_size=1, max_size=60), st.integers(1, 12), st.integers(1, 9))
def test_unescaped_quote_handling_matches_csv_module(text, num_splits, block_bytes):
    _, *expected = csv.reader(io.StringIO(text, newline=""))
    assert read_records_by_split(text.encode(), num_splits, block_bytes) == list(
        filter(None, expected)
    )


def test_quote_in_unquoted_field_does_not_buffer_rest_of_file():
    content = b'a,b\n1,26" BIKE\n' + b"2,SEDAN\n" * 500_000
    blocks = csv_pieces._read_piece(
        io.BytesIO(content), {"start": 0, "stop": len(content)}, True
    )
    assert max(block["bytes"] for block in blocks) < csv_pieces._BLOCK_BYTES + 100


def test_large_directory_is_listed_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "_BATCH_ROWS", 4)
    input_dir = write_files(
        tmp_path, {f"{i}.csv": b"" for i in range(9)} | {"below/x": b""}
    )
    batches = listing._list_folders([pa.record_batch({"path": [input_dir]})])
    assert list(map(len, batches)) == [4, 4, 2]
