"""Tests that graph algorithms return the same results with broadcast and shuffle joins."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from riderisk.operators.graph.components import (
    connected_components,
    strongly_connected_components,
)
from riderisk.operators.graph.pagerank import pagerank
from riderisk.operators.graph.paths import shortest_path_costs
from riderisk.operators.graph.routing import compute_edge_loads, compute_path_costs
from riderisk.operators.graph.structure import build_graph
from riderisk.settings import BROADCAST_BYTES
from riderisk.storage.scratch import CHECKPOINT_SETTING
from riderisk.storage.tables import Table
from tests import brute_force
from tests.support import assert_rows, frame, collect_sorted_rows

parametrize_join_strategy = pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES.default, -1]
)


def make_random_edges(nodes: range, count: int, seed: int) -> list[tuple[int, int]]:
    choice = random.Random(seed).choice
    return [(choice(nodes), choice(nodes)) for _ in range(count)]


def make_path_edges(nodes: range) -> list[tuple[int, int]]:
    return list(zip(nodes, nodes[1:]))


def collect_components(components_df) -> set[frozenset]:
    rows = collect_sorted_rows(components_df, "vertex", "component")
    groups = defaultdict(set)
    assert len(rows) == len(dict(rows))
    for vertex, component in rows:
        groups[component].add(vertex)
    return set(map(frozenset, groups.values()))


@parametrize_join_strategy
def test_connected_components(spark, set_limit, broadcast_bytes):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    star_edges = [(500, leaf) for leaf in range(501, 560)]
    edges = (
        make_path_edges(range(100, 190))
        + make_random_edges(range(60), 40, 1)
        + star_edges
        + [(999, 999)] * 2
    )
    actual = connected_components(
        build_graph(frame(spark, "source int, target int", edges))
    )
    assert collect_components(actual) == brute_force.weakly_connected_components(edges)


@parametrize_join_strategy
def test_strongly_connected_components(spark, set_limit, broadcast_bytes):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    cluster_edges = (
        make_random_edges(range(12), 55, 1)
        + make_random_edges(range(20, 30), 30, 2)
        + [(3, 25)]
    )
    peripheral_edges = [(40, 0), (29, 41), (41, 42), (42, 41), (43, 43)]
    cycle_with_tail = [*make_path_edges(range(100, 140)), (139, 100), (139, 140)]
    edges = cluster_edges + peripheral_edges + cycle_with_tail
    graph = build_graph(frame(spark, "source int, target int", edges))
    assert collect_components(
        strongly_connected_components(graph)
    ) == brute_force.mutual_groups(edges)


def test_edges_are_partitioned_and_intermediate_checkpoints_are_deleted(spark):
    edges = [(*edge, 1) for edge in make_random_edges(range(200), 900, 5)]
    graph = build_graph(frame(spark, "source int, target int, cost long", edges))
    assert len(graph.edges.frame.inputFiles()) == spark.sparkContext.defaultParallelism
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.iterdir())
    connected_components(graph)
    shortest_path_costs(
        graph.edges.frame,
        frame(spark, "search long, node long, cost long", [(0, 0, 0)]),
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 2


@parametrize_join_strategy
def test_shortest_paths_break_cost_ties_by_fewest_hops(
    spark, set_limit, broadcast_bytes
):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    random_cost = random.Random(4).randrange
    edges = [(*edge, random_cost(3)) for edge in make_random_edges(range(30), 110, 3)]
    origins = [0, 7, 777]
    actual = shortest_path_costs(
        frame(spark, "src long, dst long, cost long", edges),
        frame(
            spark,
            "search long, node long, cost long",
            [(node, node, 0) for node in origins],
        ),
    )
    expected = [
        (origin, node, *cost_and_hops)
        for origin in origins
        for node, cost_and_hops in brute_force.shortest_paths(
            brute_force.build_adjacency_list(edges), origin
        ).items()
    ]
    assert_rows(actual, expected)


@parametrize_join_strategy
def test_routing_on_grid_with_equal_cost_paths(spark, set_limit, broadcast_bytes):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    rng = random.Random(6)
    streets = [(n, n + 1) for n in range(12) if n % 4 < 3] + [
        (n, n + 4) for n in range(8)
    ]
    streets += [(0, 1), (5, 5), (50, 51)]
    rng.shuffle(streets)
    segments = [
        (edge_id, *endpoints, rng.choice([1, 1, 2]))
        for edge_id, endpoints in enumerate(streets)
    ]
    edges = segments + [
        (edge_id, dst, src, cost) for edge_id, src, dst, cost in segments
    ]
    node_pairs = make_random_edges(range(12), 60, 7) + [
        (0, 50),
        (50, 51),
        (99, 99),
        (99, 0),
        (3, 3),
    ]
    journeys = [(*pair, rng.randrange(1, 9)) for pair in node_pairs]
    costs, loads = brute_force.route_journeys(edges, journeys)

    network = Table(frame(spark, "edge_id long, src long, dst long, cost long", edges))
    journeys_df = frame(
        spark, "source_node long, target_node long, volume long", journeys
    )
    assert_rows(
        compute_path_costs(journeys_df, network),
        [(*trip, costs[trip[:2]]) for trip in journeys],
    )
    assert_rows(compute_edge_loads(journeys_df, network), loads.items())


@pytest.mark.parametrize(
    ("broadcast_bytes", "damping", "tolerance"),
    [(BROADCAST_BYTES.default, 0.85, 1e-12), (-1, 0.2, 1e-5)],
)
def test_pagerank_with_dangling_and_disconnected_nodes(
    spark, set_limit, broadcast_bytes, damping, tolerance
):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    weights = Counter(
        make_random_edges(range(15), 80, 8) + [(3, 20), (30, 31), (31, 30), (40, 40)]
    )
    edges = [(*endpoints, weight) for endpoints, weight in weights.items()]
    graph = build_graph(frame(spark, "source int, target int, weight long", edges))
    expected = brute_force.pagerank(weights, damping).items()
    assert_rows(
        pagerank(graph, damping, tolerance), expected, 2 * tolerance / (1 - damping)
    )
