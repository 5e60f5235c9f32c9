"""Queries on the models fitted to the station index."""

from pyspark.sql import DataFrame, SparkSession

from riderisk.analyses.stations import safety_index
from riderisk.models import classifier, tiers
from riderisk.models.crash_counts import fit_crash_counts
from riderisk.plans.station_index import export_watchlist
from riderisk.queries.stations import STATION_SAFETY_INDEX_SQL, stage_station_index
from riderisk.sources.warehouse import read_crashes, read_table, read_trips
from riderisk.storage.scratch import new_scratch_path


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each station's trip count and risk index to z-scores."""
    scaled = tiers.scale_features(stage_station_index(spark, data_dir))
    return scaled.select("name", "z_trip_count", "z_risk_index")


def _z_score_sql(feature: str) -> str:
    centered = f"{feature} - avg({feature}) OVER ()"
    stddev = f"stddev_pop({feature}) OVER ()"
    return f"coalesce(({centered}) / nullif({stddev}, 0), 0) AS z_{feature}"


SCALE_FEATURES_SQL = f"""
SELECT name, {_z_score_sql("trip_count")}, {_z_score_sql("risk_index")} FROM ({STATION_SAFETY_INDEX_SQL})
"""


def cluster_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by trip volume and risk using k-means."""
    return tiers.cluster_stations(stage_station_index(spark, data_dir)).select(
        "name", "cluster"
    )


def insurance_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stations to four insurance tiers, ordered by ascending mean risk."""
    return tiers.insurance_tiers(stage_station_index(spark, data_dir)).select(
        "name",
        *tiers.FEATURES,
        "z_trip_count",
        "z_risk_index",
        "cluster",
        "insurance_tier",
    )


def liability_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top 10 stations by estimated liability to CSV and return them."""
    tiered_stations = tiers.insurance_tiers(stage_station_index(spark, data_dir))
    return export_watchlist(tiered_stations, new_scratch_path(spark, "station-report"))


def tier_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the liability per trip for each insurance tier."""
    return tiers.tier_pricing(
        tiers.insurance_tiers(stage_station_index(spark, data_dir))
    )


def tier_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate cluster counts from 2 to 8 to help choose the number of tiers."""
    return tiers.tier_count_selection(stage_station_index(spark, data_dir))


def risk_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training features and labels for the high-risk classifier."""
    return classifier.build_training_set(stage_station_index(spark, data_dir))


RISK_TRAINING_SET_SQL = f"""
SELECT name, trip_count,
       coalesce(list_position(['MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX'], borough), 0) AS b_code,
       (risk_index > median(risk_index) OVER ())::INT AS is_high_risk
FROM ({STATION_SAFETY_INDEX_SQL}) WHERE borough IS NOT NULL
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training set deterministically, holding out 20% of stations for testing."""
    return classifier.train_test_split(risk_training_set(spark, data_dir))


def risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's high-risk label and random forest prediction."""
    return classifier.train_risk_classifier(
        stage_station_index(spark, data_dir)
    ).predictions


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the high-risk classifier on the held-out stations."""
    return classifier.classification_report(risk_classifier(spark, data_dir))


def crash_count_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected crash counts for each station.

    Expected counts come from a Poisson regression on trip volume and street features.
    """
    return fit_crash_counts(
        safety_index(read_trips(spark, data_dir), read_crashes(spark, data_dir)),
        read_table(spark, data_dir, "street_nodes"),
        read_table(spark, data_dir, "street_segments"),
    ).stations
