"""Station risk: cyclist casualties near a station, normalised by the trips that start there.

Stations are keyed by exact start station name. Trips are aggregated to one row per station in a
single scan; crashes are then matched to stations by a grid-based spatial join and aggregated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.functions.categories import rider_segment
from riderisk.functions.geo import round_coordinate
from riderisk.functions.risk import casualty_totals, liability, risk_index
from riderisk.operators.joins import lookup_join
from riderisk.operators.spatial import with_nearest_place, join_nearby_places
from riderisk.storage.scratch import stage
from riderisk.storage.tables import Table

# Maximum crash-to-station distance: degrees on each axis, or a radius in metres.
CATCHMENT_DEGREES = 0.0015
CATCHMENT_METRES = 150

_CRASH_TOTAL_COLUMNS = ["crash_count", "injuries", "deaths"]


def station_stats(trips: DataFrame) -> DataFrame:
    """Compute each station's mean start position and trip count: ``name, lat, lng, trip_count``."""
    return (
        trips.filter("start_station_name IS NOT NULL")
        .groupBy(F.expr("start_station_name AS name"))
        .agg(
            round_coordinate("avg(start_lat)").alias("lat"),
            round_coordinate("avg(start_lng)").alias("lng"),
            F.expr("count(*) AS trip_count"),
        )
    )


def station_slices(trips: DataFrame, *group_cols: Column) -> tuple[DataFrame, Table]:
    """Compute trip counts by station and ``group_cols``, plus ``station_stats``, in one scan."""
    partials = (
        trips.filter("start_station_name IS NOT NULL")
        .groupBy(F.expr("start_station_name AS name"), *group_cols)
        .agg(*partial_station_aggregates())
    )
    staged = stage(partials, "station-slices").frame
    return staged.drop("lat", "lng"), stage(
        merge_partial_station_stats(staged), "stations"
    )


def partial_station_aggregates() -> list[Column]:
    """Return partial aggregate expressions that ``merge_partial_station_stats`` can merge."""
    return [
        F.expr("count(*) AS trip_count"),
        F.expr("struct(sum(start_lat) AS total, count(start_lat) AS known) AS lat"),
        F.expr("struct(sum(start_lng) AS total, count(start_lng) AS known) AS lng"),
    ]


def merge_partial_station_stats(partials: DataFrame) -> DataFrame:
    """Merge ``partial_station_aggregates`` rows by station ``name`` into ``station_stats``."""
    valid_partials = partials.filter("name IS NOT NULL")
    return valid_partials.groupBy("name").agg(
        round_coordinate("try_divide(sum(lat.total), sum(lat.known))").alias("lat"),
        round_coordinate("try_divide(sum(lng.total), sum(lng.known))").alias("lng"),
        F.expr("sum(trip_count) AS trip_count"),
    )


def station_collisions(
    stations: Table, crashes: DataFrame, half_width: float = CATCHMENT_DEGREES
) -> DataFrame:
    """Aggregate nearby crashes per station, omitting stations that have none.

    A crash counts for every station it is near. For deterministic results, ``borough`` and
    ``zip_code`` each take the non-null value with the lowest ``collision_id``.
    """
    return (
        join_nearby_places(crashes, stations, half_width)
        # Group by the strings so the large aggregation uses HashAggregate, not SortAggregate.
        .groupBy("name", "borough", "zip_code")
        .agg(F.expr("min(collision_id) AS first_id"), *casualty_totals())
        .groupBy("name")
        .agg(
            F.expr("min_by(borough, nvl2(borough, first_id, NULL)) AS borough"),
            F.expr("min_by(zip_code, nvl2(zip_code, first_id, NULL)) AS zip_code"),
            *_sum_crash_totals(),
        )
    )


def score_stations(
    stations: Table, crashes: DataFrame, half_width: float = CATCHMENT_DEGREES
) -> DataFrame:
    """Add crash totals and ``risk_index`` to a stored ``station_stats`` table."""
    return (
        stations.frame.join(
            station_collisions(stations, crashes, half_width), "name", "left"
        )
        .fillna(0, _CRASH_TOTAL_COLUMNS)
        .withColumn("risk_index", risk_index())
    )


def safety_index(
    trips: DataFrame, crashes: DataFrame, half_width: float = CATCHMENT_DEGREES
) -> DataFrame:
    """Score every station by the severity of nearby cyclist casualties per 10,000 trips."""
    return score_stations(stage(station_stats(trips), "stations"), crashes, half_width)


def borough_exposure_gap(station_scores: DataFrame) -> DataFrame:
    """Sum station trip counts (in thousands) and nearby crash counts by borough."""
    return (
        station_scores.filter("borough IS NOT NULL")
        .groupBy("borough")
        .agg(
            F.expr("sum(trip_count) / 1000 AS trips_k"),
            F.expr("sum(crash_count) AS total_crashes"),
        )
        .orderBy(F.desc("trips_k"), "borough")
    )


def yearly_risk(
    trips: DataFrame, crashes: DataFrame, half_width: float = CATCHMENT_DEGREES
) -> DataFrame:
    """Compute the risk index per station and year from that year's trips and crashes.

    ``previous_risk_index`` is the prior year's index, or null if the station had no trips then.
    """
    yearly_counts, stations = station_slices(trips, F.expr("year(started_at) AS yr"))
    casualties = (
        join_nearby_places(crashes, stations, half_width)
        .groupBy("name", F.expr("year(crash_date) AS yr"))
        .agg(*casualty_totals())
    )
    prior_year_window = (
        "PARTITION BY name ORDER BY yr RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return (
        yearly_counts.filter("yr IS NOT NULL")
        .join(casualties, ["name", "yr"], "left")
        .fillna(0, _CRASH_TOTAL_COLUMNS)
        .withColumn("risk_index", risk_index())
        .withColumn(
            "previous_risk_index", F.expr(f"max(risk_index) OVER ({prior_year_window})")
        )
    )


def nearest_station_liability(
    trips: DataFrame, crashes: DataFrame, radius_m: float = CATCHMENT_METRES
) -> DataFrame:
    """Compute station liability, assigning each crash to its nearest station within the radius."""
    stations = stage(station_stats(trips), "stations")
    sites = crashes.groupBy("latitude", "longitude").agg(*casualty_totals())
    crash_totals = (
        with_nearest_place(sites, stations, "name", radius_m)
        .groupBy("name")
        .agg(*_sum_crash_totals())
    )
    return (
        stations.frame.select("name")
        .join(crash_totals, "name", "left")
        .fillna(0, _CRASH_TOTAL_COLUMNS)
        .withColumn("est_liability", liability())
    )


def trip_risk_scores(trips: DataFrame, station_scores: Table) -> DataFrame:
    """Look up each trip's start and end station risk and its share of start station liability."""
    start_lookup = station_scores.frame.select(
        F.expr("name AS start_station_name"),
        F.expr("risk_index AS start_risk"),
        _liability_per_trip().alias("liability_share"),
    )
    end_lookup = station_scores.frame.selectExpr(
        "name AS end_station_name", "risk_index AS end_risk"
    )
    scored = trips.select("ride_id", "start_station_name", "end_station_name")
    scored = lookup_join(
        scored,
        start_lookup,
        ["start_station_name"],
        "left",
        lookup_bytes=station_scores.bytes,
    )
    scored = lookup_join(
        scored,
        end_lookup,
        ["end_station_name"],
        "left",
        lookup_bytes=station_scores.bytes,
    )
    return scored.select("ride_id", "start_risk", "end_risk", "liability_share")


def segment_liability(trips: DataFrame, crashes: DataFrame) -> DataFrame:
    """Allocate each station's liability evenly to its trips and sum by rider segment and hour."""
    trip_counts, stations = station_slices(
        trips, rider_segment().alias("user_type"), F.expr("hour(started_at) AS hr")
    )
    shares = score_stations(stations, crashes).select(
        "name", _liability_per_trip().alias("share")
    )
    return (
        trip_counts.join(shares, "name")
        .groupBy("user_type", "hr")
        .agg(
            F.expr("sum(trip_count) AS rides"),
            F.expr("sum(trip_count * share) AS liability"),
        )
        .withColumn("liability_per_ride", F.expr("liability / rides"))
    )


def _sum_crash_totals() -> list[Column]:
    return [F.expr(f"sum({column}) AS {column}") for column in _CRASH_TOTAL_COLUMNS]


def _liability_per_trip() -> Column:
    return F.try_divide(liability(), "trip_count")
