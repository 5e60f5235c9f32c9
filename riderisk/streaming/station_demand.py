"""Daily trip counts per start station, updated incrementally as trips arrive.

Trips can arrive months late, so no watermark is set. The state is one small row per station and
day, regardless of trip volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riderisk.functions.categories import rider_segment
from riderisk.streaming.live_table import LiveTable
from riderisk.streaming.running import start_upsert_stream

DEMAND_TABLE = LiveTable(
    "station_demand",
    "region string, name string, day date, rides bigint, member_rides bigint",
    key=("region", "name", "day"),
)


def start(
    trips: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Aggregate a trip stream into daily station counts and upsert them into ``output_dir``."""
    counts = (
        trips.filter("started_at IS NOT NULL AND start_station_name IS NOT NULL")
        .groupBy(
            "region",
            F.expr("start_station_name AS name"),
            F.expr("date(started_at) AS day"),
        )
        .agg(
            F.expr("count(*) AS rides"),
            F.count_if(rider_segment() == "Member").alias("member_rides"),
        )
    )
    return start_upsert_stream(DEMAND_TABLE, counts, output_dir, trigger_interval)


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current total and member ride counts per region, station and day."""
    return DEMAND_TABLE.read(spark, output_dir)
