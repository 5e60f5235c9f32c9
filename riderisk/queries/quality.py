"""Data quality queries on the master tables."""

from pyspark.sql import DataFrame, SparkSession

from riderisk.analyses import quality
from riderisk.queries.shared_sql import CRASHES
from riderisk.sources.warehouse import read_collisions, read_table


def trip_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and duplicate trips by region and month."""
    return quality.trip_quality(read_table(spark, data_dir, "trips"))


TRIP_QUALITY_SQL = """
SELECT region, yyyymm, count(*) AS trip_count,
       count(*) - count(ended_at - started_at) AS missing_time,
       count(*) FILTER (ended_at < started_at) AS negative_duration,
       count(*) - count(*) FILTER (start_station_name <> '' AND end_station_name <> '')
         AS missing_station,
       count(*) - count(*) FILTER (0 NOT IN (start_lat, start_lng, end_lat, end_lng))
         AS bad_position,
       count(*) FILTER (strftime(started_at, '%Y%m') <> yyyymm) AS other_month,
       count(*) - count(DISTINCT trip) AS repeated
FROM (SELECT * EXCLUDE (ride_id) FROM trips) trip GROUP BY region, yyyymm
"""


def collision_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing coordinate, borough and cause rates before and after the location filter."""
    return quality.collision_quality(read_collisions(spark, data_dir))


_COLLISION_QUALITY_METRICS = """count(*) AS total_records,
       100 * avg((latitude IS NULL)::INT) AS pct_missing_geo,
       100 * avg((borough IS NULL)::INT) AS pct_missing_borough,
       100 * avg((factor_1 IS NOT DISTINCT FROM 'Unspecified')::INT) AS pct_unspecified_cause"""

COLLISION_QUALITY_SQL = f"""
SELECT 'all' AS scope, {_COLLISION_QUALITY_METRICS} FROM collisions_all
UNION ALL
SELECT 'geolocated', {_COLLISION_QUALITY_METRICS} FROM {CRASHES}
"""
