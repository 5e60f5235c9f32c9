"""Data quality checks for master table defects that distort the risk scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TRIP_FIELDS = (
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)

_TRIP_QUALITY_CHECKS = {
    "missing_time": "started_at IS NULL OR ended_at IS NULL",
    "negative_duration": "ended_at < started_at",
    "missing_station": "nvl(start_station_name, '') = '' OR nvl(end_station_name, '') = ''",
    "bad_position": " OR ".join(
        f"nvl({column}, 0) = 0"
        for column in ("start_lat", "start_lng", "end_lat", "end_lng")
    ),
    "other_month": "lpad(string(year(started_at) * 100 + month(started_at)), 6, '0') <> yyyymm",
}

_COLLISION_COMPLETENESS_CHECKS = {
    "pct_missing_geo": "latitude IS NULL",
    "pct_missing_borough": "borough IS NULL",
    "pct_unspecified_cause": "factor_1 = 'Unspecified'",
}


def trip_quality(trips: DataFrame) -> DataFrame:
    """Count failures of each quality check and duplicate trips per region and month.

    Duplicates are detected by a 128-bit fingerprint, so only a few bytes per distinct trip are
    shuffled instead of the whole row. Check results are packed into a single bitmask.
    """
    bitmask_sql = " + ".join(
        f"IF({check}, {1 << bit}, 0)"
        for bit, check in enumerate(_TRIP_QUALITY_CHECKS.values())
    )
    distinct_trips = trips.groupBy(
        "region",
        "yyyymm",
        F.expr(f"{bitmask_sql} AS defects"),
        _fingerprint(1),
        _fingerprint(2),
    ).agg(F.expr("count(*) AS copies"))
    return distinct_trips.groupBy("region", "yyyymm").agg(
        F.expr("sum(copies) AS trip_count"),
        *[
            F.expr(f"sum(copies * getbit(defects, {bit})) AS {name}")
            for bit, name in enumerate(_TRIP_QUALITY_CHECKS)
        ],
        F.expr("sum(copies - 1) AS repeated"),
    )


def collision_quality(collisions: DataFrame) -> DataFrame:
    """Return missing position, borough and cause percentages for 'all' and 'geolocated' reports."""
    scopes = {
        "all": "true",
        "geolocated": "latitude IS NOT NULL AND longitude IS NOT NULL",
    }
    audits_sql = ", ".join(
        _completeness_stats_sql(scope, predicate) for scope, predicate in scopes.items()
    )
    return collisions.selectExpr(f"array({audits_sql}) AS audits").selectExpr(
        "inline(audits)"
    )


def _fingerprint(seed: int) -> Column:
    # Spark's hash functions skip nulls, so prefix each value with a null indicator.
    hash_inputs = ", ".join(f"{field} IS NULL, {field}" for field in _TRIP_FIELDS)
    return F.expr(f"xxhash64({seed}, {hash_inputs}) AS fingerprint_{seed}")


def _completeness_stats_sql(scope: str, predicate: str) -> str:
    percentages = ", ".join(
        f"try_divide(100 * count_if({predicate} AND {check}), count_if({predicate})) AS {name}"
        for name, check in _COLLISION_COMPLETENESS_CHECKS.items()
    )
    return f"struct('{scope}' AS scope, count_if({predicate}) AS total_records, {percentages})"
