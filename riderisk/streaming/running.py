"""Helpers for reading file streams and starting checkpointed streaming queries."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riderisk.settings import STATE_PARTITIONS
from riderisk.streaming.live_table import LiveTable, LiveWriter


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read files arriving in a directory or its subdirectories as a stream.

    By default, Spark ignores files over a week older than the newest one. ``maxFileAge`` is raised
    so that none are skipped.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(input_dir, file_format, schema)


def start_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointed under its output directory.

    With a trigger interval such as '1 minute', the query runs indefinitely. Without one, it
    processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    table: LiveTable,
    aggregates: DataFrame,
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate into a live table.

    Spark keeps one state store per shuffle partition and commits all of them in every batch.
    A session tuned for scanning trips has far too many partitions for such small state, so the query
    runs in a copy of the caller's session with ``spark.riderisk.statePartitions`` shuffle partitions.
    """
    spark = aggregates.sparkSession
    stream_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - stream_session.conf.getAll.items():
        if stream_session.conf.isModifiable(key):
            stream_session.conf.set(key, value)
    stream_session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS.get(spark))

    view = f"{table.name}_{uuid.uuid4().hex}"
    aggregates.createGlobalTempView(view)
    try:
        stream = stream_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
        writer = LiveWriter(table, output_dir)
        return start_stream(
            stream, writer.write, output_dir, table.name, trigger_interval
        )
    finally:
        spark.catalog.dropGlobalTempView(view)
