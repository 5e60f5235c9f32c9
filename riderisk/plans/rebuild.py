"""Full pipeline rebuild, from source files to station risk, tiers and routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.plans.ingestion import ingest_all_sources
from riderisk.plans.risk_analysis import BASE_SCENARIO, Scenario, write_analysis
from riderisk.sources.warehouse import read_crashes, read_trips

_STATION_COLUMNS = [
    "name",
    "lat",
    "lng",
    "trip_count",
    "crash_count",
    "injuries",
    "deaths",
    "risk_index",
]


def rebuild_from_deliveries(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    scenario: Scenario = BASE_SCENARIO,
) -> DataFrame:
    """Ingest and analyse ``source_dir``, writing ``warehouse`` and ``analysis`` in ``output_dir``.

    Failed files are reported and contribute no rows. Reruns skip members that are already loaded.
    Returns each station with its tier, its watchlist position (if any), and route and accident
    counts for its outbound routes.
    """
    warehouse = f"{output_dir}/warehouse"
    ingest_all_sources(spark, source_dir, warehouse)
    trips = read_trips(spark, warehouse)
    crashes = read_crashes(spark, warehouse)
    outputs = write_analysis(
        trips, crashes, f"{output_dir}/analysis", scenario=scenario
    )

    watchlist = outputs["liability_watchlist"].selectExpr(
        "name", "position AS watchlist_position"
    )
    outbound_stats = (
        outputs["route_risk_graph"]
        .groupBy(F.expr("source AS name"))
        .agg(
            F.expr("count(*) AS routes"),
            F.expr("sum(path_accidents) AS route_accidents"),
        )
    )
    return (
        outputs["insurance_tiers"]
        .select(*_STATION_COLUMNS, "insurance_tier")
        .join(watchlist, "name", "left")
        .join(outbound_stats, "name", "left")
        .fillna(0, ["routes", "route_accidents"])
    )
