"""Cluster stations into insurance tiers by trip volume and risk, and estimate their liability."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.functions.risk import DEATH_COST, INJURY_COST, liability
from riderisk.operators.kmeans import summarize_clusters, fit_kmeans, nearest_centre
from riderisk.operators.ranking import ranked_top_rows
from riderisk.operators.sampling import DEFAULT_SEED
from riderisk.storage.tables import Table, empty_frame

TIER_COUNT = 4
WATCHLIST_SIZE = 10
FEATURES = ("trip_count", "risk_index")

_POINT_EXPRS = ("*", "z_trip_count AS x", "z_risk_index AS y")

_TIER_COUNT_SCHEMA = """
    k int, stations bigint, cost double, explained double,
    smallest_cluster bigint, largest_cluster bigint
"""


def scale_features(station_index: Table) -> DataFrame:
    """Add ``z_trip_count`` and ``z_risk_index``: population z-scores, 0 for a constant feature."""
    stations = station_index.frame.fillna(0, FEATURES)
    moments = [
        f"array(nvl(avg({name}), 0), nvl(stddev_pop({name}), 0))" for name in FEATURES
    ]
    z_score_exprs = [
        f"nvl(try_divide({name} - ({mean!r}D), {stddev!r}D), 0) AS z_{name}"
        for name, (mean, stddev) in zip(
            FEATURES, stations.selectExpr(*moments).collect()[0]
        )
    ]
    return stations.selectExpr("*", *z_score_exprs)


def cluster_stations(
    station_index: Table,
    k: int = TIER_COUNT,
    num_inits: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add the scaled features and a k-means ``cluster``, using the best of ``num_inits`` runs."""
    points = scale_features(station_index).selectExpr(*_POINT_EXPRS)
    centroids = fit_kmeans(points, [k], num_inits, seed).get(k, [(0.0, 0.0)])
    return points.withColumn("cluster", nearest_centre(centroids)).drop("x", "y")


def assign_tiers(clustered: DataFrame) -> DataFrame:
    """Add ``insurance_tier`` by ranking clusters on mean risk, with 'Tier 1' the lowest."""
    tiers = clustered.groupBy("cluster").agg(
        F.expr(
            "'Tier ' || row_number() OVER (ORDER BY avg(risk_index), cluster) AS insurance_tier"
        )
    )
    # The lookup has only one row per cluster, so it is safe to broadcast.
    tiered = clustered.join(F.broadcast(tiers), "cluster")
    return tiered.select(*clustered.columns, "insurance_tier")


def insurance_tiers(
    stations: Table, k: int = TIER_COUNT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the station index with each station's scaled features, cluster and tier."""
    return assign_tiers(cluster_stations(stations, k, seed=seed))


def liability_watchlist(
    tiered: DataFrame,
    top_n: int = WATCHLIST_SIZE,
    injury_cost: int = INJURY_COST,
    death_cost: int = DEATH_COST,
) -> DataFrame:
    """Return the ``top_n`` stations by estimated liability, with their rank in ``position``."""
    liabilities = tiered.select(
        "name",
        "borough",
        "zip_code",
        "trip_count",
        "risk_index",
        "injuries",
        "deaths",
        "cluster",
        "insurance_tier",
        liability(injury_cost, death_cost).alias("est_liability"),
    )
    return ranked_top_rows(liabilities, top_n, "est_liability", "name")


def tier_pricing(
    tiered: DataFrame, injury_cost: int = INJURY_COST, death_cost: int = DEATH_COST
) -> DataFrame:
    """Build a rate table with each tier's totals and estimated liability per trip."""
    return (
        tiered.groupBy("insurance_tier")
        .agg(
            F.expr("count(*) AS stations"),
            F.expr("sum(trip_count) AS trips"),
            F.expr("sum(injuries) AS injuries"),
            F.expr("sum(deaths) AS deaths"),
            F.expr("avg(risk_index) AS mean_risk_index"),
        )
        .withColumn("est_liability", liability(injury_cost, death_cost))
        .withColumn("liability_per_trip", F.try_divide("est_liability", "trips"))
    )


def tier_count_selection(
    station_index: Table,
    k_values: Iterable[int] = range(2, 9),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute k-means fit metrics for each k, up to the number of distinct stations.

    ``explained`` is the ratio of between-cluster to total variance of the scaled features.
    """
    points = scale_features(station_index).selectExpr(*_POINT_EXPRS)
    models = fit_kmeans(points, k_values, seed=seed)
    if not models:
        return empty_frame(points.sparkSession, _TIER_COUNT_SCHEMA)
    between_ss = "sum(size * (pow(mean[0], 2) + pow(mean[1], 2)))"
    return (
        summarize_clusters(points, models)
        .groupBy(F.expr("model AS k"))
        .agg(
            F.expr("sum(size) AS stations"),
            F.expr("sum(cost) AS cost"),
            F.expr(f"try_divide({between_ss}, {between_ss} + sum(cost)) AS explained"),
            F.expr("min(size) AS smallest_cluster"),
            F.expr("max(size) AS largest_cluster"),
            F.expr("count(*) AS clusters"),
        )
        .filter("clusters = k")
        .drop("clusters")
    )
