"""Daily crashes per 100,000 trips, computed from a trip stream and a crash stream.

The two streams are unioned and aggregated together. A stream-stream join would have to buffer rows
or drop late data; this stores three counters per day, and either stream can run ahead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riderisk.functions.origin import CITY_REGION
from riderisk.sources.warehouse import filter_geolocated
from riderisk.streaming.live_table import LiveTable
from riderisk.streaming.running import start_upsert_stream

RATES_TABLE = LiveTable(
    "daily_risk_rate",
    "day date, trip_count bigint, crash_count bigint, injuries bigint, risk_index double",
    key=("day",),
)


def start(
    trips: DataFrame,
    collisions: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate city trips and geolocated crashes by day and upsert the rates into ``output_dir``."""
    city_trips = trips.filter(F.col("region") == CITY_REGION).selectExpr(
        "date(started_at) AS day", "false AS is_crash", "0 AS injured"
    )
    crashes = filter_geolocated(collisions).selectExpr(
        "crash_date", "true", "nvl(cyclist_injured, 0)"
    )
    rates = (
        city_trips.union(crashes)
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            F.expr("count_if(NOT is_crash) AS trip_count"),
            F.expr("count_if(is_crash) AS crash_count"),
            F.expr("sum(injured) AS injuries"),
        )
        .withColumn("risk_index", F.expr("try_divide(1e5 * crash_count, trip_count)"))
    )
    return start_upsert_stream(RATES_TABLE, rates, output_dir, trigger_interval)


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current rates for days with both trips and crashes."""
    return RATES_TABLE.read(spark, output_dir).filter(
        "trip_count > 0 AND crash_count > 0"
    )
