"""Exact, sampled and approximate queries on ride durations, trip distances and pickup points."""

from pyspark.sql import DataFrame, SparkSession

from riderisk.analyses import estimates, rides
from riderisk.functions.categories import rider_segment
from riderisk.queries.shared_sql import NYC_TRIPS, USER_TYPE, haversine_km
from riderisk.sources.warehouse import read_table, read_trips


def trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration in minutes of each ride lasting between 1 and 60 minutes."""
    return rides.with_minutes(read_trips(spark, data_dir)).select("ride_id", "minutes")


TRIP_MINUTES_SQL = f"""
SELECT ride_id, (floor(epoch(ended_at)) - floor(epoch(started_at))) / 60 AS minutes
FROM {NYC_TRIPS} WHERE minutes > 1 AND minutes < 60
"""


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rider segment and great-circle distance of each trip between 0.1 and 15 km."""
    return rides.with_distance(read_trips(spark, data_dir)).select(
        "ride_id", rider_segment().alias("user_type"), "distance_km"
    )


TRIP_DISTANCE_SQL = f"""
SELECT ride_id, {USER_TYPE} AS user_type,
       {haversine_km("start_lat", "start_lng", "end_lat", "end_lng")} AS distance_km
FROM {NYC_TRIPS} WHERE distance_km > 0.1 AND distance_km < 15
"""


def web_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each pickup point to Web Mercator coordinates, in metres."""
    return rides.pickup_points(read_trips(spark, data_dir))


WEB_MERCATOR_SQL = f"""
SELECT ride_id, 6378137 * radians(start_lng) AS x, 6378137 * asinh(tan(radians(start_lat))) AS y
FROM {NYC_TRIPS} WHERE abs(start_lat) < 85 AND start_lng IS NOT NULL
"""


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 60-bin histogram of ride durations under an hour."""
    return rides.duration_histogram(rides.duration_counts(read_trips(spark, data_dir)))


DURATION_HISTOGRAM_SQL = f"""
WITH kept AS (SELECT (minutes * 60)::BIGINT AS seconds FROM ({TRIP_MINUTES_SQL})),
extent AS (
  SELECT if(min(seconds) = max(seconds), 30, 0) AS margin,
         min(seconds) - margin AS low, max(seconds) + margin AS high
  FROM kept HAVING count(*) > 0
), bins AS (
  SELECT bin, 60 * low + (bin - 1) * (high - low) AS lo, 60 * low + bin * (high - low) AS hi
  FROM (SELECT *, unnest(range(1, 61))::INT AS bin FROM extent)
)
SELECT bin, bins.lo / 3600 AS lo, bins.hi / 3600 AS hi, count(seconds) AS rides
FROM bins LEFT JOIN kept ON 60 * seconds >= lo AND 60 * seconds < hi + (bin = 60)::INT
GROUP BY ALL
"""


def duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of ride durations under an hour."""
    return rides.duration_density(rides.duration_counts(read_trips(spark, data_dir)))


DURATION_DENSITY_SQL = f"""
WITH kept AS ({TRIP_MINUTES_SQL}),
grid AS (
  SELECT *, unnest(range(200))::INT AS point
  FROM (SELECT min(minutes) AS low, max(minutes) AS high,
               stddev_samp(minutes) * count(*) ** -0.2 AS h
        FROM kept HAVING low < high)
), placed AS (SELECT point, h, low + (high - low) * point / 199 AS x FROM grid)
SELECT point, x,
       (SELECT avg(exp(-(((x - minutes) / h) ** 2) / 2)) FROM kept) / (h * sqrt(2 * pi()))
         AS density
FROM placed
"""


def distance_letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trip distance letter values (median and tail quantiles) per rider segment."""
    return rides.distance_letter_values(read_trips(spark, data_dir))


def _sorted_quantile_sql(p: str) -> str:
    position = f"(({p}) * (n - 1))"
    lower = f"km[floor({position})::BIGINT + 1]"
    upper = f"km[ceil({position})::BIGINT + 1]"
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


DISTANCE_LETTER_VALUES_SQL = f"""
WITH segments AS (
  SELECT user_type, count(*) AS n, list(distance_km ORDER BY distance_km) AS km,
         median(distance_km) AS median_km
  FROM ({TRIP_DISTANCE_SQL}) GROUP BY user_type
)
SELECT user_type, level, n, {_sorted_quantile_sql("0.5 ** (level + 1)")} AS lower_km, median_km,
       {_sorted_quantile_sql("1 - 0.5 ** (level + 1)")} AS upper_km
FROM (SELECT *, unnest(generate_series(1, greatest(1, floor(log2(n))::INT - 3)))::INT AS level
      FROM segments)
"""


def pickup_hexbins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count projected pickup points per cell of a hexagonal grid 100 cells wide."""
    return rides.pickup_hexbins(read_trips(spark, data_dir))


PICKUP_HEXBINS_SQL = f"""
WITH framed AS (
  SELECT *, min(x) OVER () AS x0, max(x) OVER () - min(x) OVER () AS width,
         min(y) OVER () AS y0, max(y) OVER () - min(y) OVER () AS height
  FROM ({WEB_MERCATOR_SQL}) WHERE x <> 0 AND y <> 0
), scaled AS (
  SELECT *, if(width = 0, 0, (x - x0) / width * 100) AS u,
         if(height = 0, 0, (y - y0) / height * 57) AS v,
         round_even(u, 0) AS u1, round_even(v, 0) AS v1,
         least(floor(u), 99) + 0.5 AS u2, least(floor(v), 56) + 0.5 AS v2
  FROM framed
), chosen AS (
  SELECT *, (u - u1) ** 2 + 3 * (v - v1) ** 2 < (u - u2) ** 2 + 3 * (v - v2) ** 2 AS is_first
  FROM scaled
)
SELECT (2 * if(is_first, u1, u2))::INT AS hex_col, (2 * if(is_first, v1, v2))::INT AS hex_row,
       x0 + hex_col / 200 * width AS center_x, y0 + hex_row / 114 * height AS center_y,
       count(*) AS pickups
FROM chosen GROUP BY ALL
"""


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deterministic samples for exploration: 1% of durations and 5% of distances."""
    return rides.measure_samples(read_trips(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected pickup points of a deterministic sample of 100,000 trips."""
    return rides.pickup_sample(read_trips(spark, data_dir))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip distance quantiles per year and rider segment."""
    return estimates.distance_quantiles(read_trips(spark, data_dir))


def approx_station_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ride duration quantiles and rides over 30 minutes per start station."""
    return estimates.station_durations(read_trips(spark, data_dir))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 500 routes by volume, with an error bound of 1/20,000 of all trips."""
    return estimates.busiest_routes(read_trips(spark, data_dir))


def approx_network_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations, routes and cumulative routes per region and month."""
    return estimates.network_growth(read_table(spark, data_dir, "trips"))
