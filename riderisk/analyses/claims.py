"""Screen crashes for potential claims by counting active and nearby trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.functions.risk import liability
from riderisk.operators.joins import lookup_join
from riderisk.storage.scratch import stage
from riderisk.storage.tables import Table

# Cell sizes of the nested grids, in seconds and degrees. The last size is a single catch-all cell.
_TIME_CELL_SIZES = (2.0**10, 2.0**13, 2.0**17, 2.0**22, float("inf"))
_SPACE_CELL_SIZES = (0.01, 0.04, 0.32, float("inf"))
_CELL_JOIN_KEYS = ["time_size", "space_size", "time_cell", "cell_row", "cell_col"]

_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
# Width of each window partition for running totals. Years 1 to 9999 span under 310,000 periods.
_PERIOD_SECONDS = 1 << 20


def crash_trip_exposure(trips: DataFrame, crashes: DataFrame) -> DataFrame:
    """Return liability and candidate trip counts per timestamped crash with cyclist casualties.

    ``trips_under_way`` counts trips active at the crash time, with start and end inclusive.
    ``trips_passing`` counts the subset whose start-to-end bounding box contains the crash.
    """
    casualties = stage(
        crashes.filter("cyclist_injured > 0 OR cyclist_killed > 0")
        .selectExpr(
            "collision_id",
            "to_timestamp_ntz(crash_date) + make_dt_interval(0, 0, 0, crash_second) AS crashed_at",
            "nvl(cyclist_injured, 0) AS injuries",
            "nvl(cyclist_killed, 0) AS deaths",
            "latitude",
            "longitude",
        )
        .dropna()
        .distinct()
        .withColumn("second", F.expr(f"bigint(crashed_at - {_EPOCH_SQL})")),
        "casualties",
    )
    # Crash times are whole seconds, so reduce each trip to the first and last second it covers.
    intervals = trips.selectExpr(
        f"bigint(started_at - {_EPOCH_SQL} + INTERVAL '0.999999' SECOND) AS first_second",
        f"bigint(ended_at - {_EPOCH_SQL}) AS last_second",
        "start_lat",
        "start_lng",
        "end_lat",
        "end_lng",
    ).filter("first_second <= last_second")
    return (
        casualties.frame.join(
            _count_active_trips(intervals, casualties.frame), "second"
        )
        .join(
            _count_nearby_trips(intervals.dropna(), casualties), "collision_id", "left"
        )
        .select(
            "collision_id",
            "crashed_at",
            liability().alias("est_liability"),
            "trips_under_way",
            F.expr("nvl(trips_passing, 0) AS trips_passing"),
        )
    )


def _count_active_trips(intervals: DataFrame, crash_times: DataFrame) -> DataFrame:
    """Count active trips per crash time as cumulative starts minus ends, avoiding a range join."""
    events = intervals.selectExpr(
        "stack(2, first_second, 1, last_second + 1, -1) AS (second, step)"
    )
    deltas = stage(
        events.withColumn("is_asked", F.lit(False))
        .union(crash_times.selectExpr("second", "0", "true"))
        .groupBy("second")
        .agg(F.expr("sum(step) AS step"), F.expr("bool_or(is_asked) AS is_asked"))
        .withColumn("period", F.expr(f"second div {_PERIOD_SECONDS}")),
        "trip-steps",
    ).frame
    period_offsets = deltas.groupBy("period").agg(
        F.expr("sum(sum(step)) OVER (ORDER BY period) - sum(step) AS carried")
    )
    return (
        deltas.withColumn(
            "within", F.expr("sum(step) OVER (PARTITION BY period ORDER BY second)")
        )
        .filter("is_asked")
        .join(F.broadcast(period_offsets), "period")
        .selectExpr("second", "carried + within AS trips_under_way")
    )


def _count_nearby_trips(intervals: DataFrame, casualties: Table) -> DataFrame:
    """Count active trips whose bounding box contains each crash, using a binned range join.

    Each trip is assigned to the finest time and space grid whose cells cover its extent, so it
    overlaps at most two cells per axis.
    """
    trip_cells = intervals.selectExpr(
        "first_second",
        "last_second",
        *[f"least(start_{axis}, end_{axis}) AS min_{axis}" for axis in ("lat", "lng")],
        *[
            f"greatest(start_{axis}, end_{axis}) AS max_{axis}"
            for axis in ("lat", "lng")
        ],
    ).withColumns(
        {
            "time_size": _smallest_cell_size(
                "last_second - first_second", _TIME_CELL_SIZES
            ),
            "space_size": _smallest_cell_size(
                "greatest(max_lat - min_lat, max_lng - min_lng)", _SPACE_CELL_SIZES
            ),
        }
    )
    crash_cells = casualties.frame.select(
        "collision_id", "second", "latitude", "longitude"
    )
    for size_col, sizes in (
        ("time_size", _TIME_CELL_SIZES),
        ("space_size", _SPACE_CELL_SIZES),
    ):
        crash_cells = crash_cells.withColumn(size_col, F.explode(F.lit(list(sizes))))

    range_predicates = []
    for cell_key, size_col, point_col, min_col, max_col in (
        ("time_cell", "time_size", "second", "first_second", "last_second"),
        ("cell_row", "space_size", "latitude", "min_lat", "max_lat"),
        ("cell_col", "space_size", "longitude", "min_lng", "max_lng"),
    ):
        cells_sql = f"explode(sequence(floor({min_col} / {size_col}), floor({max_col} / {size_col})))"
        trip_cells = trip_cells.withColumn(cell_key, F.expr(cells_sql))
        crash_cells = crash_cells.withColumn(
            cell_key, F.expr(f"floor({point_col} / {size_col})")
        )
        range_predicates.append(f"{point_col} BETWEEN {min_col} AND {max_col}")

    num_grids = len(_TIME_CELL_SIZES) * len(_SPACE_CELL_SIZES)
    lookup_bytes = casualties.rows * num_grids * 8 * (len(crash_cells.columns) + 1)
    return (
        lookup_join(
            trip_cells, crash_cells, _CELL_JOIN_KEYS, "inner", lookup_bytes=lookup_bytes
        )
        .filter(" AND ".join(range_predicates))
        .groupBy("collision_id")
        .agg(F.expr("count(*) AS trips_passing"))
    )


def _smallest_cell_size(extent_sql: str, sizes: tuple[float, ...]) -> Column:
    return F.coalesce(*[F.when(F.expr(extent_sql) <= size, size) for size in sizes])
