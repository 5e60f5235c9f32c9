"""Incremental refresh: merge new trips and crash revisions, then compare station risk scores."""

from pyspark.sql import DataFrame, SparkSession

from riderisk.functions.risk import liability
from riderisk.models.tiers import WATCHLIST_SIZE
from riderisk.operators.ranking import ranked_top_rows
from riderisk.plans.concurrency import run_concurrently
from riderisk.plans.station_index import STATION_INDEX_TABLE, store_station_index
from riderisk.sources.collision_store import merge_updates
from riderisk.sources.trip_master import build_deduplicated_master_trips, merge_trips
from riderisk.sources.warehouse import read_crashes, read_trips
from riderisk.storage.scratch import stage
from riderisk.storage.tables import read_or_empty

_SCORES_SCHEMA = """
    name string, trip_count bigint, crash_count bigint, injuries bigint, deaths bigint,
    risk_index double
"""


def refresh_station_risk(
    records: DataFrame, updates: DataFrame, warehouse: str
) -> DataFrame:
    """Merge landed trip records and crash revisions into a warehouse, and rescore its stations.

    Returns each station's new scores alongside its previous ones from the stored index, which is
    built first if missing. The merges only append missing rows, so a failed run is safe to retry.
    """
    spark = records.sparkSession
    if read_or_empty(spark, warehouse, STATION_INDEX_TABLE, _SCORES_SCHEMA).isEmpty():
        _rescore_stations(spark, warehouse)
    previous_scores = stage(
        _read_stored_scores(spark, warehouse).selectExpr(
            "name",
            "risk_index AS previous_risk_index",
            "est_liability AS previous_liability",
            "watchlist_position AS previous_position",
        ),
        "previous-scores",
    )
    run_concurrently(
        spark,
        lambda: merge_trips(
            stage(build_deduplicated_master_trips(records), "delivery"), warehouse
        ),
        lambda: merge_updates(updates, warehouse),
    )
    _rescore_stations(spark, warehouse)
    return _read_stored_scores(spark, warehouse).join(
        previous_scores.frame, "name", "left"
    )


def _rescore_stations(spark: SparkSession, warehouse: str) -> None:
    store_station_index(
        read_trips(spark, warehouse), read_crashes(spark, warehouse), warehouse
    )


def _read_stored_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    index = read_or_empty(spark, warehouse, STATION_INDEX_TABLE, _SCORES_SCHEMA)
    scores = index.withColumn("est_liability", liability())
    watchlist = ranked_top_rows(scores, WATCHLIST_SIZE, "est_liability", "name")
    return scores.join(
        watchlist.selectExpr("name", "position AS watchlist_position"), "name", "left"
    )
