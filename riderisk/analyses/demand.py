"""Trip demand analyses by time, location and rider type.

Each analysis is one partial aggregation over the few columns it needs. Window functions run only
on aggregated months or segments. Trips with a null start time form their own group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.functions.categories import rider_class, rider_segment
from riderisk.functions.wallclock import is_weekend, month_start, weekday_name
from riderisk.operators.ranking import top_rows

_WEIGHT_COLUMN = "trips_in_row"


def count_trips(
    trips: DataFrame, *group_cols: Column | str, name: str = "rides"
) -> DataFrame:
    """Count trips per group, from either trip-level rows or one of the rollups below."""
    count_sql = (
        f"sum({_WEIGHT_COLUMN})" if _WEIGHT_COLUMN in trips.columns else "count(*)"
    )
    return trips.groupBy(*group_cols).agg(F.expr(f"{count_sql} AS {name}"))


def hourly_rollup(trips: DataFrame) -> DataFrame:
    """Pre-aggregate trip counts by start time, truncated to the hour, and rider type.

    The result can replace ``trips`` in any analysis by time or rider, so a report needs one scan.
    """
    hour_start = "CAST(CAST(started_at AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(started_at))"
    return count_trips(
        trips,
        F.expr(f"{hour_start} AS started_at"),
        "member_casual",
        name=_WEIGHT_COLUMN,
    )


def station_pair_rollup(trips: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pre-aggregate trip counts by station pair for ``top_corridors`` and ``top_start_stations``.

    Other analyses can pass ``extra_aggs`` to compute their aggregates in the same scan.
    """
    by_station_pair = trips.groupBy("start_station_name", "end_station_name")
    return by_station_pair.agg(F.expr(f"count(*) AS {_WEIGHT_COLUMN}"), *extra_aggs)


def monthly_volume(trips: DataFrame) -> DataFrame:
    """Count trips per calendar month and add the mean across months that have trips."""
    monthly_counts = count_trips(trips, month_start("started_at").alias("month"))
    return monthly_counts.selectExpr("*", "avg(rides) OVER () AS avg_rides").orderBy(
        "month"
    )


def monthly_volume_by_segment(trips: DataFrame) -> DataFrame:
    """Count casual and member trips per month and add the mean monthly total."""
    return (
        _count_monthly_trips_by_segment(trips)
        .groupBy("month")
        .agg(
            F.expr("sum(IF(user_type = 'Casual', rides, 0)) AS casual"),
            F.expr("sum(IF(user_type = 'Member', rides, 0)) AS member"),
        )
        .selectExpr("*", "avg(casual + member) OVER () AS total_avg")
        .orderBy("month")
    )


def segment_baselines(trips: DataFrame) -> DataFrame:
    """Return mean monthly trips per segment. Months with only the other segment count as 0."""
    return (
        _count_monthly_trips_by_segment(trips)
        .selectExpr("*", "dense_rank() OVER (ORDER BY month) AS month_number")
        .selectExpr("*", "max(month_number) OVER () AS months")
        .groupBy("user_type")
        .agg(F.expr("sum(rides) / max(months) AS group_avg"))
    )


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Count trips by hour of day across all dates."""
    return count_trips(trips, F.expr("hour(started_at) AS hour"))


def weekday_demand(trips: DataFrame) -> DataFrame:
    """Count trips by day of week. ``day_order`` starts at 1 for Monday."""
    return count_trips(trips, F.expr("weekday(started_at) AS weekday")).select(
        weekday_name("weekday").alias("day"),
        F.expr("weekday + 1 AS day_order"),
        "rides",
        is_weekend("weekday").alias("is_weekend"),
    )


def rider_composition(trips: DataFrame) -> DataFrame:
    """Return trip counts and percentage shares for annual members, casual riders and others."""
    return count_trips(trips, rider_class().alias("user_type")).selectExpr(
        "*",
        "100 * rides / sum(rides) OVER () AS pct",
        "sum(rides) OVER () AS total_trips",
    )


def rider_segments(trips: DataFrame) -> DataFrame:
    """Return each raw rider type with its trip count and the segment and class it maps to."""
    return count_trips(trips, "member_casual").select(
        "member_casual",
        rider_segment().alias("segment"),
        rider_class().alias("rider_class"),
        "rides",
    )


def top_corridors(trips: DataFrame, count: int = 10) -> DataFrame:
    """Return the top 'start TO end' corridors by trip count, excluding round trips."""
    corridor_counts = count_trips(
        trips.filter("start_station_name <> end_station_name"),
        F.expr("start_station_name || ' TO ' || end_station_name AS corridor"),
        name="trip_count",
    )
    return top_rows(corridor_counts, count, "trip_count", "corridor")


def top_start_stations(trips: DataFrame, count: int = 10) -> DataFrame:
    """Return the top start stations by trip count, excluding null and empty names."""
    valid_trips = trips.filter("start_station_name <> ''")
    station_counts = count_trips(valid_trips, "start_station_name", name="trip_count")
    return top_rows(station_counts, count, "trip_count", "start_station_name")


def _count_monthly_trips_by_segment(trips: DataFrame) -> DataFrame:
    return count_trips(
        trips,
        month_start("started_at").alias("month"),
        rider_segment().alias("user_type"),
    )
