"""Batch shortest-path routing of journeys over a single network.

The network's ``edges`` have ``edge_id, src, dst`` and a positive ``cost``; journeys have a
``source_node`` and a ``target_node``. Journeys with the same source share one search.

A network within the broadcast threshold is broadcast to the executors, and the journeys are
partitioned by source. A larger network stays distributed and is searched with iterative joins.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riderisk.operators.graph.paths import shortest_path_costs
from riderisk.settings import BROADCAST_BYTES
from riderisk.storage.scratch import new_scratch_path, stage, replace_staged
from riderisk.storage.tables import Table, append_rows, read_or_empty

_LOADS_SCHEMA = "edge_id long, load long"
_UNREACHABLE_COST = 1 << 62

# Each task batches its searches so that their working arrays hold about this many cells.
_MAX_CELLS_PER_BATCH = 500_000


@dataclass(frozen=True)
class _Network:
    """An array-backed edge list whose endpoints are indices into ``nodes``."""

    nodes: np.ndarray
    tails: np.ndarray
    heads: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(cls, edges: pa.Table, *extra_nodes: np.ndarray) -> "_Network":
        src, dst, costs = (
            edges[column].to_numpy() for column in ("src", "dst", "cost")
        )
        nodes = np.unique(np.concatenate([src, dst, *extra_nodes]))
        return cls(nodes, nodes.searchsorted(src), nodes.searchsorted(dst), costs)

    def costs_from(self, sources: np.ndarray) -> np.ndarray:
        """Return the shortest-path cost matrix, with one row per source and one column per node."""
        edge_order = np.argsort(self.tails)
        indptr = self.tails[edge_order].searchsorted(np.arange(len(self.nodes) + 1))
        cost = np.full(len(sources) * len(self.nodes), _UNREACHABLE_COST)
        cost[np.arange(len(sources)) * len(self.nodes) + sources] = 0
        improved = cost == 0
        while len(frontier := np.flatnonzero(improved)):
            improved[frontier] = False
            node = frontier % len(self.nodes)
            out_degree = indptr[node + 1] - indptr[node]
            src_cells = np.repeat(frontier, out_degree)
            offset = np.repeat(indptr[node + 1] - out_degree.cumsum(), out_degree)
            edge = edge_order[offset + np.arange(len(src_cells))]
            dst_cells = src_cells - self.tails[edge] + self.heads[edge]
            candidate_cost = cost[src_cells] + self.costs[edge]
            improved[dst_cells[candidate_cost < cost[dst_cells]]] = True
            np.minimum.at(cost, dst_cells, candidate_cost)
        return cost.reshape(len(sources), -1)


@dataclass(frozen=True)
class _SearchResult:
    """A batch of journeys, the cost matrix for their sources, and each journey's index into it."""

    journeys: pa.RecordBatch
    block: _Network
    edge_ids: np.ndarray
    cost: np.ndarray
    row: np.ndarray
    column: np.ndarray


def compute_path_costs(journeys: DataFrame, edges: Table) -> DataFrame:
    """Add each journey's shortest-path ``cost``: 0 if source equals target, null if unreachable."""
    if _can_broadcast(edges):
        schema = StructType(list(journeys.schema)).add("cost", "long")
        return _search_on_executors(journeys, edges, _append_costs, schema)
    costs = _build_cost_table(journeys, edges).selectExpr(
        "search AS source_node", "node AS target_node", "cost"
    )
    joined = journeys.join(costs, ["source_node", "target_node"], "left")
    return joined.select(*journeys.columns, "cost")


def compute_edge_loads(journeys: DataFrame, edges: Table) -> DataFrame:
    """Assign each journey's ``volume`` to one shortest path and return ``edge_id, load`` totals.

    Ties are broken by backtracking from the target, always taking the incoming edge with the
    lowest ``edge_id`` that lies on a shortest path.
    """
    if _can_broadcast(edges):
        loads = _search_on_executors(journeys, edges, _backtrack_loads, _LOADS_SCHEMA)
    else:
        loads = _backtrack_loads_with_joins(journeys, edges)
    return loads.groupBy("edge_id").agg(F.expr("sum(load) AS load"))


def _can_broadcast(edges: Table) -> bool:
    return edges.bytes <= BROADCAST_BYTES.get(edges.frame.sparkSession)


def _search_on_executors(
    journeys: DataFrame,
    edges: Table,
    build_output: Callable[[_SearchResult], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    sc = journeys.sparkSession.sparkContext
    broadcast_edges = sc.broadcast(edges.frame.toArrow().sort_by("edge_id"))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                build_output, _search_in_batches(batch, broadcast_edges.value)
            )

    partitioned = journeys.repartition(sc.defaultParallelism, "source_node")
    return partitioned.sortWithinPartitions("source_node").mapInArrow(
        search_partition, schema
    )


def _search_in_batches(
    journeys: pa.RecordBatch, edges: pa.Table
) -> Iterator[_SearchResult]:
    sources = journeys["source_node"].to_numpy()
    targets = journeys["target_node"].to_numpy()
    network = _Network.of(edges, sources, targets)
    unique_sources, search_ids = np.unique(
        network.nodes.searchsorted(sources), return_inverse=True
    )
    batch_size = max(
        1, _MAX_CELLS_PER_BATCH // (len(network.nodes) + len(network.tails))
    )
    for offset in range(0, len(unique_sources), batch_size):
        batch_sources = unique_sources[offset : offset + batch_size]
        cost = network.costs_from(batch_sources)
        in_batch = (search_ids >= offset) & (search_ids < offset + batch_size)
        yield _SearchResult(
            journeys.filter(in_batch),
            network,
            edges["edge_id"].to_numpy(),
            cost,
            row=search_ids[in_batch] - offset,
            column=network.nodes.searchsorted(targets[in_batch]),
        )


def _append_costs(searched: _SearchResult) -> pa.RecordBatch:
    cost = searched.cost[searched.row, searched.column]
    return searched.journeys.append_column(
        "cost", pa.array(cost, mask=cost == _UNREACHABLE_COST)
    )


def _backtrack_loads(searched: _SearchResult) -> pa.RecordBatch:
    network, cost = searched.block, searched.cost
    # Edges are sorted by ID, so the lowest index is also the lowest ID.
    search, edge = np.nonzero(
        cost[:, network.tails] + network.costs == cost[:, network.heads]
    )
    pred_edge = np.full(cost.shape, len(network.tails))
    np.minimum.at(
        pred_edge.reshape(-1), search * len(network.nodes) + network.heads[edge], edge
    )

    loads = np.zeros(len(network.tails), np.int64)
    row = searched.row
    node = searched.column
    volume = searched.journeys["volume"].to_numpy()
    while (has_predecessor := pred_edge[row, node] < len(network.tails)).any():
        row = row[has_predecessor]
        node = node[has_predecessor]
        volume = volume[has_predecessor]
        np.add.at(loads, pred_edge[row, node], volume)
        node = network.tails[pred_edge[row, node]]
    return pa.record_batch(
        {"edge_id": searched.edge_ids[loads > 0], "load": loads[loads > 0]}
    )


def _build_cost_table(journeys: DataFrame, edges: Table) -> DataFrame:
    sources = journeys.selectExpr(
        "source_node AS search", "source_node AS node", "0L AS cost"
    )
    seeds = stage(sources.distinct(), "sources")
    return shortest_path_costs(edges.frame, seeds.frame)


def _backtrack_loads_with_joins(journeys: DataFrame, edges: Table) -> DataFrame:
    costs = _build_cost_table(journeys, edges)
    predecessors = stage(
        costs.selectExpr("search", "node AS src", "cost AS cost_before")
        .join(edges.frame, "src")
        .selectExpr(
            "search", "dst AS node", "cost_before + cost AS cost", "edge_id", "src"
        )
        .join(costs, ["search", "node", "cost"], "left_semi")
        .groupBy("search", "node")
        .agg(
            F.expr("min(edge_id) AS edge_id"),
            F.expr("min_by(src, edge_id) AS previous"),
        ),
        "last-edges",
    ).frame
    scratch_dir = new_scratch_path(journeys.sparkSession, "crossings")
    frontier = journeys.selectExpr(
        "source_node AS search", "target_node AS node", "volume AS load"
    )
    staged = None
    while True:
        node_loads = frontier.groupBy("search", "node").agg(F.expr("sum(load) AS load"))
        staged = replace_staged(
            staged, node_loads.join(predecessors, ["search", "node"]), "walk"
        )
        hops = staged.frame
        if hops.isEmpty():
            return read_or_empty(
                journeys.sparkSession, scratch_dir, "loads", _LOADS_SCHEMA
            )
        append_rows(
            hops.groupBy("edge_id").agg(F.expr("sum(load) AS load")),
            scratch_dir,
            "loads",
        )
        frontier = hops.selectExpr("search", "previous AS node", "load")
