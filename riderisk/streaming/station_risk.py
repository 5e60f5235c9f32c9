"""Risk index and liability per station, updated incrementally as crash reports arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riderisk.analyses.stations import CATCHMENT_DEGREES, station_stats
from riderisk.functions.risk import casualty_totals, liability, risk_index
from riderisk.operators.spatial import join_nearby_places
from riderisk.storage.tables import get_or_create_table
from riderisk.streaming.live_table import LiveTable, LiveWriter
from riderisk.streaming.running import start_upsert_stream

RISK_TABLE = LiveTable(
    "station_risk",
    """name string, trip_count bigint, crash_count bigint, injuries bigint, deaths bigint,
       risk_index double, est_liability bigint""",
    key=("name",),
)


def start(
    trips: DataFrame,
    crashes: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate a crash stream by nearby station, using stations derived from static trip data.

    The stations are snapshotted on the first run, so that after a restart new crashes are joined
    against the same coordinates as earlier ones.
    """
    stations = get_or_create_table(station_stats(trips), output_dir, "stations")
    totals = (
        join_nearby_places(crashes, stations, CATCHMENT_DEGREES)
        .groupBy("name", "trip_count")
        .agg(*casualty_totals())
    )
    # Write the initial values if no batch has run yet, as a previous attempt may have been interrupted.
    if (
        RISK_TABLE.history(trips.sparkSession, output_dir)
        .filter("batch_id >= 0")
        .isEmpty()
    ):
        initial_totals = stations.frame.selectExpr(
            "name", "trip_count", "0L AS crash_count", "0L AS injuries", "0L AS deaths"
        )
        LiveWriter(RISK_TABLE, output_dir).write(
            _with_risk_metrics(initial_totals), batch_id=-1
        )
    return start_upsert_stream(
        RISK_TABLE, _with_risk_metrics(totals), output_dir, trigger_interval
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current totals and risk metrics for every station."""
    return RISK_TABLE.read(spark, output_dir)


def _with_risk_metrics(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {"risk_index": risk_index(), "est_liability": liability()}
    )
