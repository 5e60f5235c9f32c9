"""Monthly casualty totals per borough, maintained under revised and out-of-order reports.

A revision must retract the previous version's contribution, which a streaming aggregate cannot do.
A live table therefore tracks the applied version of each crash, and each batch adjusts the totals
by the delta from its newer versions. A batch reads only the output of earlier batches, so replaying
it after a restart produces the same rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riderisk.functions.wallclock import month_start
from riderisk.operators.versions import get_latest_versions
from riderisk.storage.scratch import scratch_scope, stage
from riderisk.streaming.live_table import LiveTable, LiveWriter
from riderisk.streaming.running import start_stream

_MEASURES = ("crash_count", "injuries", "deaths")
_CONTRIBUTION_SCHEMA = (
    "month date, borough string, crash_count bigint, injuries bigint, deaths bigint"
)

TOTALS_TABLE = LiveTable(
    "casualty_totals", _CONTRIBUTION_SCHEMA, key=("month", "borough")
)
VERSIONS_TABLE = LiveTable(
    "counted_versions",
    f"collision_id bigint, exported_at timestamp_ntz, {_CONTRIBUTION_SCHEMA}",
    key=("collision_id",),
)


def start(
    updates: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of full crash records, versioned by ``exported_at``, into ``output_dir``."""
    versions_writer = LiveWriter(VERSIONS_TABLE, output_dir)
    totals_writer = LiveWriter(TOTALS_TABLE, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            new_versions, revised_totals = _compute_changes(batch, output_dir, batch_id)
            versions_writer.write(new_versions, batch_id)
            totals_writer.write(revised_totals, batch_id)

    return start_stream(
        updates, process_batch, output_dir, TOTALS_TABLE.name, trigger_interval
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current totals for each month and borough with at least one counted crash."""
    return TOTALS_TABLE.read(spark, output_dir).filter("crash_count > 0")


def _compute_changes(
    updates: DataFrame, output_dir: str, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Return the versions in ``updates`` newer than those already applied, and the revised totals."""
    spark = updates.sparkSession
    is_prior_batch = f"batch_id < {batch_id}"
    latest = get_latest_versions(
        _compute_contributions(updates), VERSIONS_TABLE.key, "exported_at"
    )
    incoming = stage(latest, "versions").frame
    applied = _get_applied_versions(
        VERSIONS_TABLE.history(spark, output_dir).filter(is_prior_batch), incoming
    )
    joined = incoming.join(
        applied.selectExpr("collision_id", "struct(*) AS replaced"),
        "collision_id",
        "left",
    )
    is_newer = "replaced IS NULL OR exported_at > replaced.exported_at"
    new_versions = stage(joined.filter(is_newer), "revisions").frame
    totals = TOTALS_TABLE.latest(
        TOTALS_TABLE.history(spark, output_dir).filter(is_prior_batch)
    )
    return new_versions.drop("replaced"), _compute_revised_totals(totals, new_versions)


def _compute_contributions(updates: DataFrame) -> DataFrame:
    """Compute each version's contribution to its month and borough (zero without coordinates)."""
    is_geolocated = "bigint(latitude IS NOT NULL AND longitude IS NOT NULL)"
    return updates.withColumn("month", month_start("crash_date")).selectExpr(
        "collision_id",
        "exported_at",
        *TOTALS_TABLE.key,
        f"{is_geolocated} AS crash_count",
        f"{is_geolocated} * nvl(cyclist_injured, 0) AS injuries",
        f"{is_geolocated} * nvl(cyclist_killed, 0) AS deaths",
    )


def _get_applied_versions(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the currently applied version of each incoming crash.

    IDs increase over time and revisions affect recent crashes, so the ID range filter skips most files.
    """
    min_id, max_id = incoming.selectExpr(
        "min(collision_id)", "max(collision_id)"
    ).first()
    in_range = history.filter(F.col("collision_id").between(min_id, max_id))
    return VERSIONS_TABLE.latest(in_range.join(incoming, "collision_id", "semi"))


def _compute_revised_totals(totals: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Return updated totals for the months and boroughs affected by additions or retractions."""
    additions = new_versions.selectExpr(
        *TOTALS_TABLE.key, *_MEASURES, "true AS changed"
    )
    retractions = new_versions.filter("replaced IS NOT NULL").selectExpr(
        "replaced.month",
        "replaced.borough",
        *[f"-replaced.{name}" for name in _MEASURES],
        "true",
    )
    return (
        additions.union(retractions)
        .union(totals.selectExpr("*", "false"))
        .groupBy(*TOTALS_TABLE.key)
        .agg(
            *[F.expr(f"sum({name}) AS {name}") for name in _MEASURES],
            F.expr("any(changed) AS changed"),
        )
        .filter("changed")
        .drop("changed")
    )
