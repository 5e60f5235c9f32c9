"""Queries on station risk and liability."""

from pyspark.sql import DataFrame, SparkSession

from riderisk.analyses import stations
from riderisk.plans.station_index import store_station_index
from riderisk.queries.shared_sql import NYC_TRIPS, CRASHES, USER_TYPE, haversine_km
from riderisk.sources.warehouse import read_crashes, read_trips
from riderisk.storage.scratch import new_scratch_path, stage
from riderisk.storage.tables import Table


def stage_station_index(spark: SparkSession, data_dir: str) -> Table:
    """Build the station safety index from ``data_dir`` and stage it as a scratch table."""
    index = stations.safety_index(
        read_trips(spark, data_dir), read_crashes(spark, data_dir)
    )
    return stage(index, "station-index")


def station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean coordinates and trip count of each start station."""
    return stations.station_stats(read_trips(spark, data_dir))


STATION_STATS_SQL = f"""
SELECT start_station_name AS name, round(avg(start_lat), 9) AS lat,
       round(avg(start_lng), 9) AS lng, count(*) AS trip_count
FROM {NYC_TRIPS} WHERE name IS NOT NULL GROUP BY name
"""

_STATION_CRASH_PAIRS = f"""(
SELECT * FROM ({STATION_STATS_SQL}) JOIN collisions_all
  ON latitude BETWEEN lat - 0.0015 AND lat + 0.0015
 AND longitude BETWEEN lng - 0.0015 AND lng + 0.0015
)"""

_CASUALTY_TOTALS = """count(*) AS crash_count,
       coalesce(sum(cyclist_injured), 0)::BIGINT AS injuries,
       coalesce(sum(cyclist_killed), 0)::BIGINT AS deaths"""

_TOTALS_OR_ZERO = """REPLACE (coalesce(crash_count, 0) AS crash_count,
       coalesce(injuries, 0) AS injuries, coalesce(deaths, 0) AS deaths)"""

_RISK_INDEX = "(3 * injuries + 10 * deaths) * 10000 / trip_count"

LIABILITY = "(35000 * injuries + 500000 * deaths)"


def station_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crash and casualty totals, borough and ZIP code for stations with nearby crashes."""
    station_table = stage(station_stats(spark, data_dir), "stations")
    return stations.station_collisions(station_table, read_crashes(spark, data_dir))


STATION_COLLISIONS_SQL = f"""
SELECT name, arg_min(borough, collision_id) AS borough,
       arg_min(zip_code, collision_id) AS zip_code, {_CASUALTY_TOTALS}
FROM {_STATION_CRASH_PAIRS} GROUP BY name
"""


def station_safety_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each start station by nearby cyclist casualties per 10,000 trips."""
    trips = read_trips(spark, data_dir)
    crashes = read_crashes(spark, data_dir)
    return store_station_index(
        trips, crashes, new_scratch_path(spark, "station-report")
    ).frame


STATION_SAFETY_INDEX_SQL = f"""
SELECT *, {_RISK_INDEX} AS risk_index
FROM (SELECT * {_TOTALS_OR_ZERO}
      FROM ({STATION_STATS_SQL}) LEFT JOIN ({STATION_COLLISIONS_SQL}) USING (name))
"""


def borough_exposure_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip volume and crashes near stations by borough."""
    index = stations.safety_index(
        read_trips(spark, data_dir), read_crashes(spark, data_dir)
    )
    return stations.borough_exposure_gap(index)


BOROUGH_EXPOSURE_GAP_SQL = f"""
SELECT borough, sum(trip_count) / 1000 AS trips_k, sum(crash_count)::BIGINT AS total_crashes
FROM ({STATION_SAFETY_INDEX_SQL}) WHERE borough IS NOT NULL GROUP BY borough
"""


def station_yearly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly station risk with the prior year's value for year-over-year comparison."""
    return stations.yearly_risk(
        read_trips(spark, data_dir), read_crashes(spark, data_dir)
    )


STATION_YEARLY_RISK_SQL = f"""
WITH ridden AS (
  SELECT start_station_name AS name, year(started_at)::INT AS yr, count(*) AS trip_count
  FROM {NYC_TRIPS} WHERE name IS NOT NULL AND yr IS NOT NULL GROUP BY name, yr
), hurt AS (
  SELECT name, year(crash_date)::INT AS yr, {_CASUALTY_TOTALS}
  FROM {_STATION_CRASH_PAIRS} GROUP BY name, yr
), scored AS (
  SELECT *, {_RISK_INDEX} AS risk_index
  FROM (SELECT * {_TOTALS_OR_ZERO} FROM ridden LEFT JOIN hurt USING (name, yr))
)
SELECT scored.*, earlier.risk_index AS previous_risk_index
FROM scored LEFT JOIN scored earlier ON earlier.name = scored.name AND earlier.yr = scored.yr - 1
"""


def nearest_station_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liability per station, assigning each crash to the nearest to avoid double counts."""
    trips = read_trips(spark, data_dir)
    crashes = read_crashes(spark, data_dir)
    return stations.nearest_station_liability(trips, crashes)


NEAREST_STATION_LIABILITY_SQL = f"""
WITH charged AS (
  SELECT *, {haversine_km("latitude", "longitude", "lat", "lng")} * 1000 AS metres
  FROM (SELECT *, row_number() OVER () AS report FROM {CRASHES})
  JOIN ({STATION_STATS_SQL}) ON latitude BETWEEN lat - 0.002 AND lat + 0.002
  WHERE metres <= 150
  QUALIFY row_number() OVER (PARTITION BY report ORDER BY metres, name) = 1
)
SELECT name, crash_count, injuries, deaths, {LIABILITY} AS est_liability
FROM (SELECT * {_TOTALS_OR_ZERO}
      FROM ({STATION_STATS_SQL})
      LEFT JOIN (SELECT name, {_CASUALTY_TOTALS} FROM charged GROUP BY name) USING (name))
"""


def trip_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's start and end station risk and its liability share."""
    return stations.trip_risk_scores(
        read_trips(spark, data_dir), stage_station_index(spark, data_dir)
    )


_STATION_LIABILITY_PER_TRIP = f"""(
SELECT name, risk_index, {LIABILITY} / trip_count AS share FROM ({STATION_SAFETY_INDEX_SQL})
)"""

TRIP_RISK_SCORES_SQL = f"""
WITH shares AS {_STATION_LIABILITY_PER_TRIP}
SELECT ride_id, s.risk_index AS start_risk, e.risk_index AS end_risk, s.share AS liability_share
FROM {NYC_TRIPS}
LEFT JOIN shares s ON s.name = start_station_name
LEFT JOIN shares e ON e.name = end_station_name
"""


def segment_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate station liability by rider segment and hour of day."""
    return stations.segment_liability(
        read_trips(spark, data_dir), read_crashes(spark, data_dir)
    )


SEGMENT_LIABILITY_SQL = f"""
SELECT {USER_TYPE} AS user_type, hour(started_at)::INT AS hr, count(*) AS rides,
       sum(share) AS liability, avg(share) AS liability_per_ride
FROM {NYC_TRIPS} JOIN {_STATION_LIABILITY_PER_TRIP} ON name = start_station_name
GROUP BY user_type, hr
"""
