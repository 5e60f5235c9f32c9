"""Analyses of trip duration, distance and pickup location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.functions.categories import rider_segment
from riderisk.functions.geo import (
    MERCATOR_MAX_LATITUDE,
    great_circle_km,
    mercator_x,
    mercator_y,
)
from riderisk.functions.wallclock import whole_seconds_between
from riderisk.operators.density import histogram, kernel_density
from riderisk.operators.hexbins import hexagon_counts
from riderisk.operators.quantiles import exact_quantiles
from riderisk.operators.sampling import DEFAULT_SEED, sample_fraction, sample_rows

# Exclusive bounds for a valid ride; anything outside is a false start or a data error.
MIN_MINUTES, MAX_MINUTES = 1, 60
MIN_KM, MAX_KM = 0.1, 15.0

# Enough letter-value levels for 2^52 trips, beyond which a double cannot distinguish ranks.
_MAX_LEVEL = 49

_HAS_MAPPABLE_START = (
    f"abs(start_lat) < {MERCATOR_MAX_LATITUDE} AND start_lng IS NOT NULL"
)
_HAS_VALID_START = f"{_HAS_MAPPABLE_START} AND start_lat <> 0 AND start_lng <> 0"


def with_minutes(trips: DataFrame) -> DataFrame:
    """Add the duration in whole ``seconds`` and in ``minutes``, and drop out-of-range trips."""
    return (
        _with_non_inlined_column(
            trips, "seconds", whole_seconds_between("started_at", "ended_at")
        )
        .filter(f"seconds BETWEEN {60 * MIN_MINUTES + 1} AND {60 * MAX_MINUTES - 1}")
        .withColumn("minutes", F.expr("seconds / 60"))
    )


def with_distance(trips: DataFrame) -> DataFrame:
    """Add the start-to-end great-circle ``distance_km`` and drop out-of-range trips."""
    distance = great_circle_km("start_lat", "start_lng", "end_lat", "end_lng")
    return _with_non_inlined_column(trips, "distance_km", distance).filter(
        f"distance_km > {MIN_KM}D AND distance_km < {MAX_KM}D"
    )


def pickup_points(trips: DataFrame) -> DataFrame:
    """Project mappable start positions to Web Mercator metres, as ``ride_id, x, y``."""
    return trips.filter(_HAS_MAPPABLE_START).select(
        "ride_id",
        mercator_x("start_lng").alias("x"),
        mercator_y("start_lat").alias("y"),
    )


def duration_counts(trips: DataFrame) -> DataFrame:
    """Count valid rides by duration in whole seconds. The result always has under 3,600 rows."""
    return with_minutes(trips).groupBy("seconds").agg(F.expr("count(*) AS rides"))


def duration_histogram(counts: DataFrame, bins: int = 60) -> DataFrame:
    """Build a histogram from ``duration_counts``, with bin edges in minutes."""
    weighted_durations = counts.selectExpr("seconds AS value", "rides AS weight")
    return histogram(weighted_durations, bins, margin=30).selectExpr(
        "bin", "lo / 60 AS lo", "hi / 60 AS hi", "weight AS rides"
    )


def duration_density(counts: DataFrame, points: int = 200) -> DataFrame:
    """Return a kernel density estimate of duration in minutes from ``duration_counts``."""
    return kernel_density(
        counts.selectExpr("seconds / 60 AS value", "rides AS weight"), points
    )


def distance_letter_values(trips: DataFrame) -> DataFrame:
    """Return the exact median distance and letter values (nested tail quantiles) per segment.

    Level 1 spans the quartiles, and each further level halves both tails as long as they contain
    at least four trips.
    """
    distances = with_distance(trips).select(
        rider_segment().alias("key"), F.expr("distance_km AS value")
    )
    tail_probabilities = [0.5 ** (level + 1) for level in range(1, _MAX_LEVEL + 1)]
    probabilities = [0.5, *tail_probabilities, *(1 - p for p in tail_probabilities)]
    return (
        exact_quantiles(distances, probabilities, MIN_KM, MAX_KM)
        .selectExpr(
            "*",
            "int(rint(-log2(least(p, 1 - p)))) - 1 AS level",
            "max(IF(p = 0.5D, quantile, NULL)) OVER (PARTITION BY key) AS median",
        )
        .filter("level = 1 OR (level > 1 AND shiftright(n, level + 1) >= 4)")
        .groupBy(F.expr("key AS user_type"), "level", "n")
        .agg(
            F.expr("min(quantile) AS lower_km"),
            F.expr("max(median) AS median_km"),
            F.expr("max(quantile) AS upper_km"),
        )
    )


def pickup_bounding_box() -> Column:
    """Return an aggregate for the min and max ``corners`` of a group's pickup bounding box."""

    def build_corner(agg_func: str) -> Column:
        axes = ("start_lat", "start_lng")
        return F.struct(
            *(
                F.expr(f"{agg_func}(IF({_HAS_VALID_START}, {axis}, NULL)) AS {axis}")
                for axis in axes
            )
        )

    return F.array(build_corner("min"), build_corner("max")).alias("corners")


def pickup_hexbins(
    trips: DataFrame, across: int = 100, rollup: DataFrame | None = None
) -> DataFrame:
    """Count pickups per hexagonal bin, excluding invalid zero coordinates that distort the extent.

    Pass a ``rollup`` of the same trips with ``pickup_bounding_box`` to scan them only once.
    """
    bounds = None if rollup is None else rollup.select(F.inline("corners"))
    hexagons = hexagon_counts(
        trips.filter(_HAS_VALID_START), "start_lat", "start_lng", across, bounds
    )
    return hexagons.withColumnRenamed("points", "pickups")


def measure_samples(
    trips: DataFrame,
    duration_fraction: float = 0.01,
    distance_fraction: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw independent, deterministic samples of duration (minutes) and distance (kilometres)."""
    durations = with_minutes(sample_fraction(trips, "ride_id", duration_fraction, seed))
    distances = with_distance(
        sample_fraction(trips, "ride_id", distance_fraction, seed + 1)
    )
    return durations.selectExpr(
        "'duration' AS sample_name", "ride_id", "minutes AS measure"
    ).union(distances.selectExpr("'distance'", "ride_id", "distance_km"))


def pickup_sample(
    trips: DataFrame, size: int = 100_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``pickup_points`` for a deterministic sample of ``size`` trips."""
    pickups = trips.select("ride_id", "start_lat", "start_lng")
    return pickup_points(sample_rows(pickups, "ride_id", size, seed))


def _with_non_inlined_column(trips: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column via ``explode`` so Catalyst does not inline and recompute it in each filter."""
    return trips.withColumn(name, F.explode(F.array(expr)))
