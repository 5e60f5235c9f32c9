"""Queries on trip volume by time, rider type and station."""

from pyspark.sql import DataFrame, SparkSession

from riderisk.analyses import demand
from riderisk.queries.shared_sql import NYC_TRIPS, USER_TYPE
from riderisk.sources.warehouse import read_trips

_MONTH_EXPR = "date_trunc('month', started_at)::DATE"

_RIDER_CLASS_EXPR = """CASE
  WHEN lower(member_casual) IN ('member', 'subscriber') THEN 'Annual Member'
  WHEN lower(member_casual) IN ('casual', 'customer') THEN 'Casual Rider' ELSE 'Other' END"""


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per calendar month, with the monthly mean as a baseline for system growth."""
    return demand.monthly_volume(read_trips(spark, data_dir))


MONTHLY_VOLUME_SQL = f"""
SELECT {_MONTH_EXPR} AS month, count(*) AS rides, avg(count(*)) OVER () AS avg_rides
FROM {NYC_TRIPS} GROUP BY month
"""


def monthly_volume_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly trips for members and casual riders."""
    return demand.monthly_volume_by_segment(read_trips(spark, data_dir))


MONTHLY_VOLUME_BY_SEGMENT_SQL = f"""
SELECT {_MONTH_EXPR} AS month,
       count(*) FILTER ({USER_TYPE} = 'Casual') AS casual,
       count(*) FILTER ({USER_TYPE} = 'Member') AS member,
       avg(count(*)) OVER () AS total_avg
FROM {NYC_TRIPS} GROUP BY month
"""


def segment_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean monthly trips for each rider segment."""
    return demand.segment_baselines(read_trips(spark, data_dir))


SEGMENT_BASELINES_SQL = f"""
SELECT {USER_TYPE} AS user_type,
       count(*) / (SELECT count(*) FROM ({MONTHLY_VOLUME_SQL})) AS group_avg
FROM {NYC_TRIPS} GROUP BY user_type
"""


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip starts by hour of day."""
    return demand.hourly_demand(read_trips(spark, data_dir))


HOURLY_DEMAND_SQL = f"""
SELECT hour(started_at)::INT AS hour, count(*) AS rides FROM {NYC_TRIPS} GROUP BY ALL
"""


def weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by day of week, with a weekend flag."""
    return demand.weekday_demand(read_trips(spark, data_dir))


WEEKDAY_DEMAND_SQL = f"""
SELECT *, coalesce(day_order > 5, false) AS is_weekend
FROM (SELECT dayname(started_at) AS day, isodow(started_at)::INT AS day_order, count(*) AS rides
      FROM {NYC_TRIPS} GROUP BY ALL)
"""


def rider_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and shares for annual members, casual riders and others."""
    return demand.rider_composition(read_trips(spark, data_dir))


RIDER_COMPOSITION_SQL = f"""
SELECT {_RIDER_CLASS_EXPR} AS user_type, count(*) AS rides,
       100 * count(*) / sum(count(*)) OVER () AS pct,
       (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM {NYC_TRIPS} GROUP BY user_type
"""


def rider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment, rider class and trip count for each raw rider type."""
    return demand.rider_segments(read_trips(spark, data_dir))


RIDER_SEGMENTS_SQL = f"""
SELECT member_casual, {USER_TYPE} AS segment, {_RIDER_CLASS_EXPR} AS rider_class, count(*) AS rides
FROM {NYC_TRIPS} GROUP BY ALL
"""


def top_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 corridors by trip count, excluding round trips."""
    return demand.top_corridors(read_trips(spark, data_dir))


TOP_CORRIDORS_SQL = f"""
SELECT concat_ws(' TO ', start_station_name, end_station_name) AS corridor, count(*) AS trip_count
FROM {NYC_TRIPS} WHERE start_station_name <> end_station_name
GROUP BY corridor ORDER BY trip_count DESC, corridor LIMIT 10
"""


def top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 start stations by trip count."""
    return demand.top_start_stations(read_trips(spark, data_dir))


TOP_START_STATIONS_SQL = f"""
SELECT start_station_name, count(*) AS trip_count
FROM {NYC_TRIPS} WHERE length(start_station_name) > 0
GROUP BY ALL ORDER BY trip_count DESC, start_station_name LIMIT 10
"""
