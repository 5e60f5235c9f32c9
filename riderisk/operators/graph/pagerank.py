"""Weighted PageRank, run to convergence."""

from itertools import pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.operators.graph.structure import Graph, spread
from riderisk.operators.joins import lookup_join
from riderisk.storage.scratch import stage, replace_staged

_STEPS_PER_CHECKPOINT = 6


def pagerank(
    graph: Graph, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute PageRank using each edge's ``weight`` and return ``vertex, rank``.

    Iterates ``visits = 1 + damping * inflow`` and normalizes the visits to sum to 1, which is
    equivalent to teleporting from dangling nodes to a random vertex. Stops once no node's relative
    change in an iteration exceeds ``tolerance``.
    """
    nodes = graph.vertices.frame
    edges = graph.edges.frame
    node_bytes = graph.vertices.bytes
    out_weights = edges.groupBy("src").agg(F.expr("sum(weight) AS leaving"))
    probs = lookup_join(
        edges, out_weights, ["src"], "inner", lookup_bytes=node_bytes
    ).selectExpr("src", "dst", f"{damping!r}D * weight / leaving AS share")
    # Zero-weight self-loops preserve each node's previous scores across iterations.
    transitions = stage(
        spread(probs.union(nodes.selectExpr("node", "node", "0D"))), "flows"
    )
    state_bytes = 8 * (_STEPS_PER_CHECKPOINT + 2) * graph.vertices.rows
    cols = [f"visits_{step}" for step in range(_STEPS_PER_CHECKPOINT + 1)]

    state = nodes.select("node", F.lit(1 / (1 - damping)).alias(cols[0]))
    staged = None
    while True:
        for step, col in enumerate(cols[1:]):
            sources = state.withColumnRenamed("node", "src")
            prev_aggs = [
                f"max(IF(src = dst, {prev}, NULL)) AS {prev}"
                for prev in cols[: step + 1]
            ]
            state = (
                lookup_join(
                    transitions.frame,
                    sources,
                    ["src"],
                    "inner",
                    lookup_bytes=state_bytes,
                )
                .groupBy(F.expr("dst AS node"))
                .agg(
                    *map(F.expr, prev_aggs),
                    F.expr(f"1 + sum(share * {cols[step]}) AS {col}"),
                )
            )
        staged = replace_staged(staged, state, "visits")
        *_, prev_score, score = history = [F.col(col) for col in cols]
        total, delta = staged.frame.agg(
            F.sum(score), F.max(F.abs(1 - prev_score / score))
        ).first()
        if total is None or delta <= tolerance:
            transitions.discard()
            return nodes.join(staged.frame, "node").select(
                "vertex", (score / total).alias("rank")
            )
        state = staged.frame.select(
            "node", _extrapolate(staged.frame, history).alias(cols[0])
        )


def _extrapolate(state: DataFrame, history: list[Column]) -> Column:
    """Extrapolate from recent iterates, keeping the last one unless the L1 residual improves.

    Reduced-rank extrapolation saves most of the 100+ iterations that convergence can take.
    """
    deltas = [curr - prev for prev, curr in pairwise(history)]
    dot_products = state.agg(
        *(F.sum(a * b) for a, b in product(deltas, repeat=2))
    ).first()
    gram = np.reshape(dot_products, (len(deltas), -1))
    norms = np.sqrt(gram.diagonal())
    weights = np.linalg.solve(
        gram / np.outer(norms, norms) + 1e-13 * np.eye(len(norms)), 1 / norms
    )
    weights = (weights / norms / (weights / norms).sum()).tolist()

    def combine(columns: list[Column]) -> Column:
        return sum(weight * column for weight, column in zip(weights, columns))

    new_l1, last_l1 = state.agg(
        F.sum(F.abs(combine(deltas))), F.sum(F.abs(deltas[-1]))
    ).first()
    return (
        F.greatest(combine(history[1:]), F.lit(1.0))
        if new_l1 < last_l1
        else history[-1]
    )
