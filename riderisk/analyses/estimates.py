"""Single-scan approximate aggregates with known error bounds, from fixed-size mergeable sketches."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.analyses.rides import with_distance, with_minutes
from riderisk.analyses.routes import NETWORK_SIZE, filter_valid_route_trips, top_routes
from riderisk.functions.categories import rider_segment
from riderisk.functions.wallclock import month_start
from riderisk.storage.scratch import stage

log = logging.getLogger(__name__)

# A frequent-items sketch that tracks this many routes has 2^17 slots, so the count error is at
# most 3.5 / 2^17 of all trips: less than one in 37,000.
_MAX_TRACKED_ROUTES = 90_000

# Per-task sketches are first merged in this many groups, so no single task merges all of them.
_MERGE_GROUPS = 256

# 2^14 HyperLogLog registers give a standard error below 1%.
_DISTINCT_PRECISION = 14


def distance_quantiles(
    trips: DataFrame,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate distance quantiles per year and segment, with rank error within ``1 / accuracy``."""
    probabilities = ", ".join(f"{percent / 100!r}D" for percent in percents)
    return (
        with_distance(trips)
        .groupBy(F.expr("year(started_at) AS yr"), rider_segment().alias("user_type"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"percentile_approx(distance_km, array({probabilities}), {accuracy}) AS km"
            ),
        )
        .selectExpr("*", "posexplode(km) AS (place, distance_km)")
        .withColumn("percent", F.get(F.lit(list(percents)), "place"))
        .select("yr", "user_type", "percent", "n", "distance_km")
    )


def station_durations(
    trips: DataFrame, limit_minutes: int = 30, accuracy: int = 500
) -> DataFrame:
    """Return the ride count, over-limit count and p50 and p90 durations for each start station.

    The counts are exact; the two percentiles have a rank error within ``1 / accuracy``.
    """
    return (
        with_minutes(trips.filter("start_station_name IS NOT NULL"))
        .groupBy(F.expr("start_station_name AS name"))
        .agg(
            F.expr("count(*) AS rides"),
            F.expr(f"count_if(minutes > {limit_minutes}) AS over_limit"),
            F.expr(
                f"percentile_approx(minutes, array(0.5D, 0.9D), {accuracy}) AS typical"
            ),
        )
        .selectExpr(
            "name",
            "rides",
            "over_limit",
            "typical[0] AS p50_minutes",
            "typical[1] AS p90_minutes",
        )
    )


def busiest_routes(trips: DataFrame, count: int = NETWORK_SIZE) -> DataFrame:
    """Estimate the top routes with a frequent-items sketch, as ``source, target, est_volume``.

    The sketch only returns routes whose counts exceed its error bound. If fewer than ``count`` do,
    as with near-uniform traffic, this logs a warning and falls back to exact counts in a second
    scan. The fallback is skipped if the returned routes account for every trip.
    """
    # The sketch takes one string per item; the length prefix allows splitting the two names later.
    route_key = (
        "length(start_station_name) || ':' || start_station_name || end_station_name"
    )
    sketches = (
        filter_valid_route_trips(trips)
        .selectExpr(
            f"{route_key} AS route",
            f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS part",
        )
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(route, {_MAX_TRACKED_ROUTES}) AS sketch"),
            F.expr("count(*) AS trips"),
        )
    )
    # Combining zero sketches fails, so group by a constant key to skip empty partitions.
    estimates = (
        sketches.groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ROUTES}) AS sketch"),
            F.expr("sum(trips) AS trips"),
        )
        .selectExpr(
            "trips",
            f"inline(approx_top_k_estimate(sketch, {count})) (route, est_volume)",
        )
        .withColumn("parts", F.split("route", ":", 2))
        .selectExpr(
            "left(parts[1], int(parts[0])) AS source",
            "substr(parts[1], int(parts[0]) + 1) AS target",
            "est_volume",
            "trips",
        )
    )
    staged = stage(estimates, "route-estimates").frame
    num_routes, covers_all_trips = staged.selectExpr(
        "count(*)", "sum(est_volume) = max(trips)"
    ).first()
    if num_routes == count or covers_all_trips:
        return staged.drop("trips")
    log.warning(
        "Only %d routes stand out in the sketch; counting the busiest exactly",
        num_routes,
    )
    return top_routes(trips, count).selectExpr(
        "source", "target", "volume AS est_volume"
    )


def network_growth(trips: DataFrame) -> DataFrame:
    """Estimate distinct stations, distinct routes and cumulative routes per region and month.

    The cumulative count merges the monthly HyperLogLog sketches, so trips are scanned only once.
    """
    station_hash = "nvl2(start_station_name, xxhash64(start_station_name), NULL)"
    route_hash = """IF(start_station_name IS NULL OR end_station_name IS NULL,
                  NULL, xxhash64(start_station_name, end_station_name))"""
    cumulative_sketch = (
        "hll_union_agg(route_sketch) OVER (PARTITION BY region ORDER BY month)"
    )
    return (
        trips.filter("started_at IS NOT NULL")
        .groupBy("region", month_start("started_at").alias("month"))
        .agg(
            F.expr("count(*) AS rides"),
            F.expr(
                f"hll_sketch_agg({station_hash}, {_DISTINCT_PRECISION}) AS station_sketch"
            ),
            F.expr(
                f"hll_sketch_agg({route_hash}, {_DISTINCT_PRECISION}) AS route_sketch"
            ),
        )
        .selectExpr(
            "region",
            "month",
            "rides",
            "hll_sketch_estimate(station_sketch) AS stations",
            "hll_sketch_estimate(route_sketch) AS routes",
            f"hll_sketch_estimate({cumulative_sketch}) AS routes_to_date",
        )
    )
