"""Shortest paths over edges with non-negative integer costs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.operators.joins import lookup_join
from riderisk.storage.scratch import stage, replace_staged

_STEPS_PER_CHECKPOINT = 3
_BYTES_PER_STATE = 40


def shortest_path_costs(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Compute the minimum cost to reach each node, returning ``search, node, cost, hops``.

    ``edges`` is a materialized table of ``src, dst, cost``. ``seeds`` has ``search, node, cost``:
    the source nodes and initial costs of each independent search. ``hops`` is the minimum edge
    count among the shortest paths. Unreachable nodes are omitted.
    """
    best = stage(
        seeds.selectExpr("search", "node", "cost", "0L hops", "true is_new"), "costs"
    )
    num_searches = best.frame.select("search").distinct().count()
    max_states = best.rows + num_searches * edges.select("dst").distinct().count()
    out_edges = edges.selectExpr("src AS node", "dst", "cost AS toll")
    while not (frontier := best.frame.filter("is_new").drop("is_new")).isEmpty():
        candidates = best.frame.withColumn("is_new", F.lit(False))
        for steps_left in reversed(range(_STEPS_PER_CHECKPOINT)):
            expanded = lookup_join(
                out_edges,
                frontier,
                ["node"],
                "inner",
                lookup_bytes=max_states * _BYTES_PER_STATE,
            )
            frontier = _min_cost_per_node(
                expanded.selectExpr(
                    "search", "dst AS node", "cost + toll AS cost", "hops + 1 hops"
                )
            )
            # Only candidates from the last iteration still need to be expanded.
            candidates = candidates.unionByName(
                frontier.withColumn("is_new", F.lit(not steps_left))
            )
        best = replace_staged(best, _min_cost_per_node(candidates), "costs")
    return best.frame.drop("is_new")


def _min_cost_per_node(candidates: DataFrame) -> DataFrame:
    best = F.min(F.struct(*candidates.drop("search", "node").columns)).alias("best")
    return (
        candidates.groupBy("search", "node")
        .agg(best)
        .select("search", "node", "best.*")
    )
