"""K-means on two standardized features, batching restarts and values of k into shared scans.

Spark ML fits one restart for one k at a time, at dozens of jobs each. Here each restart computes
its initial centres in its own task, from the weighted cells of a fine grid. All restarts are then
refined together on the full dataset and compared by their within-cluster sum of squares.
"""

import json
import logging
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riderisk.operators.sampling import DEFAULT_SEED

log = logging.getLogger(__name__)

Centres = list[tuple[float, float]]

_MAX_PASSES = 300


def fit_kmeans(
    points: DataFrame, counts: Iterable[int], starts: int = 10, seed: int = DEFAULT_SEED
) -> dict[int, Centres]:
    """Fit k-means on columns ``x`` and ``y``; return the sorted centres for each k in ``counts``.

    Clusters are never empty, so fewer than k centres are returned only if there are fewer than k
    distinct points. Empty input gives an empty result. Restarts that have not converged after 300
    iterations trigger a warning, but remain candidates for the best fit.
    """
    trials = dict(enumerate(_first_centres(points, list(counts), starts, seed)))
    active, costs = list(trials), {}
    for _ in range(_MAX_PASSES):
        if not active:
            break
        stats = summarize_clusters(
            points, {trial: trials[trial][1] for trial in active}
        ).collect()
        for trial in list(active):
            clusters, (k, centres) = [
                row for row in stats if row.model == trial
            ], trials[trial]
            # Round the cost so that summation order cannot break ties between restarts.
            costs[trial] = float(f"{sum(cluster.cost for cluster in clusters):.10g}")
            if _centres_converged(new_centres := _update_centres(clusters, k), centres):
                active.remove(trial)
            else:
                trials[trial] = k, new_centres
    if active:
        log.warning(
            "K-means: %d starts had not settled after %d passes",
            len(active),
            _MAX_PASSES,
        )
    return dict(trials[trial] for trial in sorted(trials, key=costs.get, reverse=True))


def nearest_centre(centres: Centres) -> Column:
    """Return the index in ``centres`` of the centre nearest to ``x, y``."""
    return _argmin_distance(_typed_literal(centres, "array<array<double>>"))["cluster"]


def summarize_clusters(points: DataFrame, models: Mapping[int, Centres]) -> DataFrame:
    """Compute ``size``, ``mean``, ``cost`` and ``farthest`` point per ``model`` and ``cluster``."""
    model_rows = [
        {"model": model, "centres": centres} for model, centres in models.items()
    ]
    all_models = _typed_literal(
        model_rows, "array<struct<model int, centres array<array<double>>>>"
    )
    return (
        points.select("x", "y", F.inline(all_models))
        .withColumn("nearest", _argmin_distance(F.col("centres")))
        .groupBy("model", "nearest.cluster")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("array(avg(x), avg(y)) AS mean"),
            F.expr("count(*) * (var_pop(x) + var_pop(y)) AS cost"),
            F.expr("max(struct(nearest.distance, x, y)) AS farthest"),
        )
    )


def _typed_literal(value: list, sql_type: str) -> Column:
    """Encode ``value`` as a single literal, so every iteration reuses the same generated code."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def _argmin_distance(centres: Column) -> Column:
    def distance_struct(centre: Column, cluster: Column) -> Column:
        distance = (F.col("x") - centre[0]) ** 2 + (F.col("y") - centre[1]) ** 2
        return F.struct(distance.alias("distance"), cluster.alias("cluster"))

    return F.array_min(F.transform(centres, distance_struct))


def _update_centres(clusters: Sequence[Row], k: int) -> Centres:
    """Move each centre to its cluster mean, and reseed one empty cluster at the farthest point."""
    centres = [tuple(cluster.mean) for cluster in clusters]
    outliers = [cluster.farthest for cluster in clusters if cluster.cost > 0]
    if len(centres) < k and outliers:
        farthest = max(outliers)
        centres.append((farthest.x, farthest.y))
    return sorted(centres)


def _centres_converged(first: Centres, second: Centres) -> bool:
    return len(first) == len(second) and np.allclose(first, second, rtol=0, atol=1e-6)


def _first_centres(
    points: DataFrame, counts: list[int], starts: int, seed: int
) -> list[tuple[int, Centres]]:
    """Return k and the initial centres of each restart, deduplicated to avoid repeated work."""
    # Cells are 1/256 of a standard deviation wide at the mean and widen in proportion to distance.
    # Standardized values are bounded by sqrt(n), so even 10^12 points use < 1,100 cells per axis.
    cells = points.groupBy(
        F.expr("floor(32 * asinh(8 * x)) AS cell_x"),
        F.expr("floor(32 * asinh(8 * y)) AS cell_y"),
    ).agg(F.expr("avg(x) AS x"), F.expr("avg(y) AS y"), F.expr("count(*) AS weight"))
    num_partitions = min(
        len(counts) * starts, points.sparkSession.sparkContext.defaultParallelism
    )
    trials = (
        cells.withColumn("k", F.explode(F.lit(counts)))
        .selectExpr(
            "*", f"{seed:d} AS seed", f"explode(sequence(1, {starts})) AS start"
        )
        .repartition(num_partitions, "k", "start")
        .groupBy("k", "start")
        .applyInArrow(_fit_single_start, "k long, centres array<array<double>>")
        .collect()
    )
    unique_trials = {
        (trial.k, tuple(sorted(map(tuple, trial.centres)))) for trial in trials
    }
    return [(k, list(centres)) for k, centres in sorted(unique_trials)]


def _fit_single_start(cells: pa.Table) -> pa.Table:
    cells = cells.sort_by([("cell_x", "ascending"), ("cell_y", "ascending")])
    seed, k, start = (cells[column][0].as_py() for column in ("seed", "k", "start"))
    # Encode points as complex numbers to subtract and average both coordinates at once.
    points = cells["x"].to_numpy() + 1j * cells["y"].to_numpy()
    weights = cells["weight"].to_numpy()
    centres = _init_kmeans_plus_plus(
        points, weights, k, np.random.default_rng([seed, k, start])
    )
    for _ in range(_MAX_PASSES):
        labels = _squared_distances(centres, points).argmin(axis=0)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        previous, centres = centres, (member_weights * points).sum(
            1
        ) / member_weights.sum(1)
        if np.array_equal(previous, centres):
            break
    coordinates = [[centre.real, centre.imag] for centre in centres]
    return pa.Table.from_pylist([{"k": k, "centres": coordinates}])


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: sample candidates by cost and keep the one minimizing total cost."""
    centres = rng.choice(points, 1, p=weights / weights.sum())
    costs = _squared_distances(centres, points)[0] * weights
    while len(centres) < k and costs.any():
        candidates = rng.choice(points, 2 + int(np.log(k)), p=costs / costs.sum())
        candidate_costs = np.minimum(
            costs, _squared_distances(candidates, points) * weights
        )
        best = candidate_costs.sum(axis=1).argmin()
        centres = np.append(centres, candidates[best])
        costs = candidate_costs[best]
    return centres


def _squared_distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    offsets = centres[:, None] - points
    return offsets.real**2 + offsets.imag**2
