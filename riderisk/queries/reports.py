"""Queries that run a job end to end and summarize its output."""

from pyspark.sql import DataFrame, SparkSession

from riderisk.plans import exploration, refresh, risk_analysis
from riderisk.plans.risk_analysis import BASE_SCENARIO, Scenario
from riderisk.queries.loading import CONSOLIDATE_TRIPS_SQL, UPSERT_COLLISIONS_SQL
from riderisk.queries.stations import LIABILITY, STATION_SAFETY_INDEX_SQL
from riderisk.sources import collision_store, trip_master
from riderisk.sources.warehouse import (
    read_collisions,
    read_crashes,
    read_neighborhoods,
    read_table,
    read_trips,
)
from riderisk.storage.scratch import new_scratch_path

SCENARIOS = {
    "base": BASE_SCENARIO,
    "coarse": Scenario(n_clusters=3, injury_cost=20_000, top_n=10, min_volume=500),
    "fine": Scenario(n_clusters=6, injury_cost=70_000, top_n=50, min_volume=10),
}


def run_risk_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station index, tiers, classifier, watchlist, route network and reports."""
    trips = read_trips(spark, data_dir)
    crashes = read_crashes(spark, data_dir)
    return risk_analysis.run_risk_analysis(
        trips, crashes, new_scratch_path(spark, "risk-analysis")
    )


def risk_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare risk analysis results across the base, coarse and fine scenarios."""
    trips = read_trips(spark, data_dir)
    crashes = read_crashes(spark, data_dir)
    output_dir = new_scratch_path(spark, "scenarios")
    return risk_analysis.compare_scenarios(trips, crashes, output_dir, SCENARIOS)


def refresh_station_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare station risk before and after merging new trips and collision updates.

    The merge runs on a scratch copy of the warehouse.
    """
    warehouse_dir = new_scratch_path(spark, "warehouse")
    trips = trip_master.repartition_by_month(read_table(spark, data_dir, "trips"))
    trip_master.overwrite_master(trips, warehouse_dir)
    collision_store.create_store(
        read_table(spark, data_dir, "collisions_all"), warehouse_dir
    )
    raw_trips = read_table(spark, data_dir, "trips_raw")
    collision_updates = read_table(spark, data_dir, "collision_updates")
    return refresh.refresh_station_risk(raw_trips, collision_updates, warehouse_dir)


_RANKED_STATIONS_SQL = f"""
SELECT name, trip_count, crash_count, injuries, deaths, risk_index, est_liability,
       if(place <= 10, place, NULL)::INT AS watchlist_position
FROM (SELECT *, {LIABILITY} AS est_liability,
             row_number() OVER (ORDER BY {LIABILITY} DESC, name) AS place
      FROM ({STATION_SAFETY_INDEX_SQL}))
"""

REFRESH_STATION_RISK_SQL = f"""
WITH merged_trips AS (SELECT * FROM trips UNION ALL BY NAME ({CONSOLIDATE_TRIPS_SQL})),
     first_crashes AS (SELECT DISTINCT * FROM collisions_all),
     merged_crashes AS ({UPSERT_COLLISIONS_SQL})
SELECT later.*, earlier.risk_index AS previous_risk_index,
       earlier.est_liability AS previous_liability, earlier.watchlist_position AS previous_position
FROM (WITH trips AS (FROM merged_trips), collisions_all AS (FROM merged_crashes)
      {_RANKED_STATIONS_SQL}) later
LEFT JOIN (WITH collisions_all AS (FROM first_crashes) {_RANKED_STATIONS_SQL}) earlier USING (name)
"""


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables for all trip, collision and combined exploratory analyses."""
    return exploration.write_exploration_report(
        read_trips(spark, data_dir),
        read_collisions(spark, data_dir),
        read_neighborhoods(spark, data_dir),
        new_scratch_path(spark, "exploration"),
    )
