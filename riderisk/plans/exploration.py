"""Source tables for all exploratory charts, refreshed in one run.

Trips make up most of the data. Most analyses read from three small rollups, so trips are scanned
six times rather than once per table: once per rollup, twice for the exact distance quantiles, and
once for the hexbins.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from riderisk.analyses import crashes as crash_analyses
from riderisk.analyses import demand, exposure, quality, rides, stations
from riderisk.plans.concurrency import run_concurrently
from riderisk.sources.warehouse import filter_geolocated
from riderisk.storage.scratch import stage
from riderisk.storage.tables import overwrite_table

Section = dict[str, Callable[[], DataFrame]]


def write_exploration_report(
    trips: DataFrame, collisions: DataFrame, neighborhoods: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite each table in its section's directory, and return the row count per table.

    ``collisions`` contains all crash reports, including those without coordinates.
    """
    spark = trips.sparkSession
    crashes = filter_geolocated(collisions)
    location_aggs = [
        *stations.partial_station_aggregates(),
        rides.pickup_bounding_box(),
    ]
    by_hour, by_pair, durations = run_concurrently(
        spark,
        lambda: stage(demand.hourly_rollup(trips), "trips-by-hour").frame,
        lambda: stage(
            demand.station_pair_rollup(trips, *location_aggs), "trips-by-pair"
        ).frame,
        lambda: stage(rides.duration_counts(trips), "trips-by-duration").frame,
    )
    sections = {
        "risk": _build_risk_section(by_hour, by_pair, crashes),
        "trips": _build_trip_section(trips, by_hour, by_pair, durations),
        "collisions": _build_collision_section(by_hour, collisions, neighborhoods),
    }

    def write(section: str, name: str) -> dict:
        table = overwrite_table(
            sections[section][name](), f"{output_dir}/{section}", name
        )
        return {"output_name": name, "section": section, "row_count": table.rows}

    steps = [
        partial(write, section, name)
        for section in sections
        for name in sections[section]
    ]
    return spark.createDataFrame(pa.Table.from_pylist(run_concurrently(spark, *steps)))


def _build_trip_section(
    trips: DataFrame, by_hour: DataFrame, by_pair: DataFrame, durations: DataFrame
) -> Section:
    return _key_by_name(
        partial(rides.distance_letter_values, trips),
        partial(rides.pickup_hexbins, trips, rollup=by_pair),
        partial(rides.duration_histogram, durations),
        partial(rides.duration_density, durations),
        partial(demand.monthly_volume, by_hour),
        partial(demand.monthly_volume_by_segment, by_hour),
        partial(demand.segment_baselines, by_hour),
        partial(demand.hourly_demand, by_hour),
        partial(demand.weekday_demand, by_hour),
        partial(demand.rider_composition, by_hour),
        partial(demand.top_corridors, by_pair),
        partial(demand.top_start_stations, by_pair),
    )


def _build_collision_section(
    by_hour: DataFrame, collisions: DataFrame, neighborhoods: DataFrame
) -> Section:
    crashes = filter_geolocated(collisions)
    return _key_by_name(
        partial(quality.collision_quality, collisions),
        partial(
            exposure.actuarial_statistics, exposure.slot_exposure(by_hour, crashes)
        ),
        partial(crash_analyses.vehicle_lethality, crashes),
        partial(crash_analyses.daily_injury_rate, crashes),
        partial(
            crash_analyses.day_type_distribution,
            crash_analyses.daily_injury_rate(crashes),
        ),
        partial(crash_analyses.severity_heatmap, crashes),
        partial(crash_analyses.crash_heatmap, crashes),
        partial(crash_analyses.danger_streets, crashes),
        partial(crash_analyses.casualty_matrix, crashes),
        partial(crash_analyses.hourly_crashes, crashes),
        partial(crash_analyses.contributing_factors, crashes),
        partial(crash_analyses.borough_severity, crashes),
        partial(crash_analyses.seasonal_crashes, crashes),
        partial(crash_analyses.identification_severity, crashes),
        partial(crash_analyses.zip_hotspots, crashes, neighborhoods),
    )


def _build_risk_section(
    by_hour: DataFrame, by_pair: DataFrame, crashes: DataFrame
) -> Section:
    def borough_exposure_gap() -> DataFrame:
        stats = stations.merge_partial_station_stats(
            by_pair.withColumnRenamed("start_station_name", "name")
        )
        index = stations.score_stations(stage(stats, "stations"), crashes)
        return stations.borough_exposure_gap(index)

    return _key_by_name(
        partial(borough_exposure_gap),
        partial(exposure.hourly_risk_rate, by_hour, crashes),
        partial(exposure.monthly_exposure_injuries, by_hour, crashes),
        partial(exposure.risk_quadrants, exposure.slot_exposure(by_hour, crashes)),
        partial(exposure.segment_threat_matrix, by_hour, crashes),
    )


def _key_by_name(*analyses: partial) -> Section:
    """Key each analysis by its function name, which becomes the output table name."""
    return {analysis.func.__name__: analysis for analysis in analyses}
