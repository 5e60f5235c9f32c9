import math
import random
from collections import Counter

import numpy as np
import pytest

from riderisk.analyses.streets import street_features
from riderisk.models import classifier, tiers
from riderisk.models.crash_counts import fit_crash_counts
from riderisk.operators import kmeans
from riderisk.operators.poisson import fit_poisson, fitted_mean
from riderisk.queries import models as model_queries
from riderisk.queries.stations import STATION_SAFETY_INDEX_SQL, stage_station_index
from riderisk.schemas import TABLE_SCHEMAS
from riderisk.storage.tables import Table
from tests import brute_force
from tests.support import assert_rows, frame, collect_sorted_rows, fetch_duckdb_rows


@pytest.fixture(scope="module")
def sample_index(spark, data_dir) -> Table:
    return stage_station_index(spark, data_dir)


def make_station_index(spark, stations) -> Table:
    """Build a single-borough station index from ``(trip_count, risk_index)`` pairs."""
    rows = [
        (f"s{n:03}", "QUEENS", trips, float(risk))
        for n, (trips, risk) in enumerate(stations)
    ]
    schema = "name string, borough string, trip_count long, risk_index double"
    return Table(frame(spark, schema, rows))


def test_insurance_tiers_are_near_optimal_clusters_ordered_by_risk(sample_index):
    tiers_df = tiers.insurance_tiers(sample_index)
    stations = tiers_df.toPandas()
    points = stations[["z_trip_count", "z_risk_index"]].to_numpy()
    centroids = np.array(
        [points[stations.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == stations.cluster).all()
    assert squared_distances.min(axis=1).sum() <= 1.05 * brute_force.min_kmeans_cost(
        points, 4
    )

    expected = []
    for tier, group in stations.groupby("insurance_tier"):
        trips, injuries, deaths = (
            group[["trip_count", "injuries", "deaths"]].sum().tolist()
        )
        cost = 35_000 * injuries + 500_000 * deaths
        risk = float(group.risk_index.mean())
        expected.append(
            (tier, len(group), trips, injuries, deaths, risk, cost, cost / trips)
        )
    assert [row[0] for row in sorted(expected, key=lambda row: row[5])] == [
        f"Tier {number}" for number in (1, 2, 3, 4)
    ]
    assert_rows(tiers.tier_pricing(tiers_df), expected)


def test_kmeans_cost_is_near_optimal_for_every_tier_count(sample_index):
    points = np.array(
        collect_sorted_rows(
            tiers.scale_features(sample_index), "z_trip_count", "z_risk_index"
        )
    )
    actual = collect_sorted_rows(tiers.tier_count_selection(sample_index))
    assert [row[:2] for row in actual] == [(k, len(points)) for k in range(2, 9)]
    for k, station_count, cost, explained_variance, min_size, max_size in actual:
        assert cost <= 1.1 * brute_force.min_kmeans_cost(points, k, starts=60)
        assert explained_variance == pytest.approx(1 - cost / (2 * station_count))
        assert 1 <= min_size <= station_count / k <= max_size


def test_well_separated_clusters_map_to_tiers_regardless_of_partitioning(spark):
    jitter = random.Random(1).randrange
    centroids = [(5000, 10), (100, 300), (5000, 700), (100, 2000)]
    index = make_station_index(
        spark, [(t + jitter(50), r + jitter(9)) for t, r in centroids for _ in range(9)]
    )
    actual = collect_sorted_rows(
        tiers.insurance_tiers(index), "name", "insurance_tier", "cluster"
    )
    assert [row[1] for row in actual] == [
        f"Tier {n}" for n in (1, 2, 3, 4) for _ in range(9)
    ]
    repartitioned = Table(index.frame.repartition(5))
    assert actual == collect_sorted_rows(
        tiers.insurance_tiers(repartitioned), "name", "insurance_tier", "cluster"
    )


@pytest.mark.parametrize(
    ("stations", "sizes"),
    [
        ([(7, 0.1)] * 3, [3]),
        ([(7, 0.1)] * 3 + [(9, 0.1)] * 7, [3, 7]),
        ([(1, 0), (2, 0), (3, 0), (3, 0), (10**9, 0)], [1, 1, 1, 2]),
    ],
)
def test_tier_count_is_capped_by_distinct_feature_vectors(spark, stations, sizes):
    tier_sizes = Counter(
        collect_sorted_rows(
            tiers.insurance_tiers(make_station_index(spark, stations)), "insurance_tier"
        )
    )
    assert sorted(tier_sizes.values()) == sizes
    assert sorted(tier_sizes) == [
        (f"Tier {number}",) for number in range(1, len(sizes) + 1)
    ]


def test_tier_count_selection_is_capped_by_distinct_feature_vectors(spark):
    index = make_station_index(spark, [(1, 5), (1, 5), (3, 5), (11, 5)])
    expected = [(2, 4, 8 / 3 / 17, 1 - 2 / 3 / 17, 1, 3), (3, 4, 0.0, 1.0, 1, 2)]
    assert_rows(tiers.tier_count_selection(index), expected)


def test_kmeans_selects_best_run_by_final_cost_and_logs_non_convergence(
    spark, monkeypatch, caplog
):
    points = frame(
        spark, "x double, y double", [(x, y) for x in (0, 1, 9, 10) for y in (0, 1)]
    )
    local_minimum_init = [(5.0, 0.0), (5.0, 1.0)]
    high_cost_init = [(-99.0, 0.5), (100.0, 0.5)]
    monkeypatch.setattr(
        kmeans,
        "_first_centres",
        lambda *_: [(2, local_minimum_init), (2, high_cost_init)],
    )
    assert kmeans.fit_kmeans(points, [2]) == {2: [(0.5, 0.5), (9.5, 0.5)]}
    assert "settled" not in caplog.text
    monkeypatch.setattr(kmeans, "_MAX_PASSES", 1)
    kmeans.fit_kmeans(points, [2])
    assert "1 starts had not settled" in caplog.text


def test_watchlist_returns_highest_liability_stations(spark, data_dir):
    expected = fetch_duckdb_rows(
        f"""SELECT name, 35000 * injuries + 500000 * deaths AS cost
            FROM ({STATION_SAFETY_INDEX_SQL}) ORDER BY cost DESC, name LIMIT 10""",
        data_dir,
    )
    watchlist = model_queries.liability_watchlist(spark, data_dir).dropna(
        subset="insurance_tier"
    )
    assert collect_sorted_rows(watchlist, "position", "name", "est_liability") == [
        (position, *station) for position, station in enumerate(expected, 1)
    ]


def test_high_risk_label_requires_risk_strictly_above_median(spark):
    training_df = classifier.build_training_set(
        make_station_index(spark, [(1, 1), (1, 2), (1, 3)])
    )
    assert [row[2:] for row in collect_sorted_rows(training_df)] == [
        (3, 0),
        (3, 0),
        (3, 1),
    ]


@pytest.mark.parametrize("stations", [1, 2, 5, 6, 15])
def test_train_test_split_holds_out_twenty_percent_rounded_up(spark, stations):
    split_df = classifier.train_test_split(
        make_station_index(spark, [(1, 1)] * stations).frame
    )
    assert split_df.where("split = 'test'").count() == math.ceil(stations / 5)


def test_random_forest_generalizes_to_held_out_stations(spark):
    index = make_station_index(spark, [(trips, 1000 - trips) for trips in range(200)])
    trained = classifier.train_risk_classifier(index)
    assert trained.model.stages[-1].getNumTrees == 100
    assert trained.model.stages[-1].summary.predictions.count() == 160
    report = {
        row[0]: row
        for row in collect_sorted_rows(
            classifier.classification_report(trained.predictions)
        )
    }
    assert report["accuracy"][1] == 40 and report["accuracy"][4] >= 0.9


def test_random_forest_training_accuracy_meets_threshold_baseline(sample_index):
    stations = classifier.train_risk_classifier(sample_index).predictions.toPandas()
    assert stations.groupby(["trip_count", "b_code"]).prediction.nunique().max() == 1
    train = stations[stations.split == "train"]
    accuracies = [
        ((train.trip_count <= threshold) == train.is_high_risk).mean()
        for threshold in train.trip_count
    ]
    assert (train.prediction == train.is_high_risk).mean() >= max(
        max(accuracies), 1 - min(accuracies)
    ) - 0.02


def test_classifier_skips_single_class_dataset_but_fits_single_class_training_split(
    spark,
):
    untrained = classifier.train_risk_classifier(
        make_station_index(spark, [(1, 5), (2, 5), (3, 5)])
    )
    assert untrained.model is None
    assert classifier.classification_report(untrained.predictions).isEmpty()
    for risks in ([1, 2], [2, 1]):
        trained = classifier.train_risk_classifier(
            make_station_index(spark, zip([1, 2], risks)), trees=3
        )
        assert trained.predictions.dtypes == untrained.predictions.dtypes
        assert len(collect_sorted_rows(trained.predictions)) == 2


def test_classification_report_uses_only_test_split(spark):
    outcomes = [(0, 0, "test")] * 3 + [(1, 0, "test"), (1, 1, "train")]
    predictions = frame(
        spark, "is_high_risk int, prediction int, split string", outcomes
    )
    assert_rows(
        classifier.classification_report(predictions),
        [
            ("0", 3, 4, 3, 0.75, 1.0, 6 / 7),
            ("1", 1, 0, 0, 0.0, 0.0, 0.0),
            ("accuracy", 4, 4, 3, 0.75, 0.75, 0.75),
            ("macro avg", 4, 4, 3, 0.375, 0.5, 3 / 7),
            ("weighted avg", 4, 4, 3, 0.5625, 0.75, 9 / 14),
        ],
    )


def test_crash_count_poisson_maximizes_likelihood(spark, data_dir):
    stations = model_queries.crash_count_poisson(spark, data_dir).toPandas()
    design_matrix = np.column_stack(
        [
            np.ones(len(stations)),
            np.log(stations.trip_count),
            stations.streets,
            stations.lanes,
        ]
    )
    log_means = np.log(stations.expected_crashes.to_numpy())
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_means)[
        0
    ] == pytest.approx(log_means)
    assert design_matrix.T @ stations.expected_crashes == pytest.approx(
        design_matrix.T @ stations.crash_count
    )


def test_poisson_fit_converges_with_extreme_outlier(spark):
    counts = [(0, 1), (1, 0), (2, 2), (3, 2_000_000), (40, 1)]
    intercept, slope = fit_poisson(frame(spark, "x int, y long", counts), "y", ["x"])
    x, y = np.array(counts).T
    means = np.exp(intercept + slope * x)
    assert (means.sum(), x @ means) == pytest.approx((y.sum(), x @ y), rel=1e-10)


def test_collinear_features_do_not_change_fitted_means(spark):
    df = frame(spark, "x int, y long", [(0, 0), (0, 1), (1, 30_000), (1, 50_000)])
    features = ["x", "2 * x + 1", "4", "0"]
    means = df.select("x", fitted_mean(fit_poisson(df, "y", features), features))
    assert_rows(means, [(0, 0.5), (0, 0.5), (1, 40_000.0), (1, 40_000.0)])


@pytest.mark.parametrize(
    ("counts", "has_fit"),
    [([0, 0, 0], False), ([0, 0, 6], False), ([0, 6, 0], True), ([], False)],
)
def test_poisson_fit_returns_none_on_separation_or_empty_input(spark, counts, has_fit):
    coefficients = fit_poisson(
        frame(spark, "x int, y long", enumerate(counts)), "y", ["x"]
    )
    assert coefficients == (pytest.approx([math.log(2), 0]) if has_fit else None)


def test_street_features_count_self_loops_once_and_null_lanes_as_zero(spark):
    segment_rows = [
        (1, 7, 7, 5, None, True),
        (2, 7, 8, 0, None, None),
        (3, 8, 7, 5, None, False),
    ]
    features = street_features(
        frame(spark, TABLE_SCHEMAS["street_segments"], segment_rows)
    )
    assert_rows(features, [(7, 3, 1), (8, 2, 0)])


def test_crash_counts_are_modelled_only_for_stations_on_the_street_graph(spark):
    node_rows = [(2, 40.7, -74.0), (1, 40.7, -74.0), (3, 41.0, 0.0)]
    nodes = frame(spark, TABLE_SCHEMAS["street_nodes"], node_rows)
    segments = frame(
        spark, TABLE_SCHEMAS["street_segments"], [(1, 1, 9, 5, None, True)]
    )
    matched_stations = [
        ("A", 40.7, -74.0, 5, 1),
        ("", 40.701, -74.0, 5, 4),
        ("No street", 41.0, 0.0, 5, 7),
    ]
    unmatched_stations = [("Far", 40.71, -74.0, 5, 99), ("Lost", None, -74.0, 5, 99)]
    schema = "name string, lat double, lng double, trip_count long, crash_count long"
    model = fit_crash_counts(
        frame(spark, schema, matched_stations + unmatched_stations), nodes, segments
    )
    expected = [
        ("A", 5, 1, 1, 1, 2.5),
        ("", 5, 1, 1, 4, 2.5),
        ("No street", 5, 0, 0, 7, 7.0),
    ]
    assert_rows(model.stations, expected)
    assert list(model.coefficients) == [
        "intercept",
        "ln(trip_count)",
        "streets",
        "lanes",
    ]


def test_watchlist_breaks_liability_ties_by_name(spark):
    casualties = [("b", 100, 0), ("B", 0, 7), ("", 0, 0), ("a", 1, 0)]
    tiers_df = frame(
        spark, "name string, injuries long, deaths long", casualties
    ).selectExpr(
        "*",
        *[f"NULL AS {column}" for column in ("borough", "zip_code", *tiers.FEATURES)],
        "0 AS cluster",
        "'Tier 1' AS insurance_tier",
    )
    actual = collect_sorted_rows(
        tiers.liability_watchlist(tiers_df, 3), "position", "name", "est_liability"
    )
    assert actual == [(1, "B", 3_500_000), (2, "b", 3_500_000), (3, "a", 35_000)]
