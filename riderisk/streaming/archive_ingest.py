"""Incrementally update the trip master table as archives arrive.

The stream contains only the names of new files. Each micro-batch runs a regular load and appends
its trips to the master table, producing the same warehouse state as batch ingestion.

Spark's file source skips empty files and names that start with '.' or '_', so every trigger also
lists the inbox to find those, even when the source reports no new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riderisk.plans.ingestion import load_trip_files
from riderisk.sources.archives import filter_trip_files
from riderisk.sources.trip_master import summarize_by_month, read_master
from riderisk.storage.listing import list_files
from riderisk.storage.scratch import scratch_scope, stage
from riderisk.storage.tables import append_rows, read_or_empty
from riderisk.streaming.running import read_file_stream, start_stream

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_SEEN_HIDDEN_FILES_TABLE = "hidden_files_seen"


def start(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that ingests trip files arriving anywhere under ``inbox``.

    Files must appear atomically, for example by being renamed from a different extension. Failed
    files are not added to the manifest, so the next batch ingestion retries them.
    """
    file_stream = read_file_stream(
        spark, inbox, _BINARY_FILE_SCHEMA, "binaryFile", files_per_batch
    )
    file_names = file_stream.selectExpr("substring_index(path, '/', -1) AS source_file")
    heartbeats = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    ).selectExpr("''")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            _ingest_new_files(batch_df, inbox, warehouse)

    return start_stream(
        file_names.union(heartbeats),
        process_batch,
        warehouse,
        "archive_arrivals",
        trigger_interval,
    )


def read(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return a summary of the current master table by region and month."""
    return summarize_by_month(read_master(spark, warehouse))


def _ingest_new_files(file_names: DataFrame, inbox: str, warehouse: str) -> None:
    """Load files reported by the stream, new hidden or empty files, and any with the same names."""
    spark = file_names.sparkSession
    inbox_files = filter_trip_files(list_files(spark, inbox))
    seen_files = read_or_empty(
        spark, warehouse, _SEEN_HIDDEN_FILES_TABLE, "path string, length long"
    )
    seen_lengths = seen_files.groupBy("path").agg(
        F.collect_set("length").alias("seen_lengths")
    )
    is_new = "nvl(NOT array_contains(seen_lengths, length), length = 0 OR path RLIKE '/[._]')"
    hidden_files = stage(
        inbox_files.join(seen_lengths, "path", "left").filter(is_new), "hidden-files"
    ).frame
    new_file_names = file_names.union(hidden_files.select("source_file"))
    files_to_load = stage(
        inbox_files.join(new_file_names, "source_file", "semi"), "arrivals"
    ).frame
    if not files_to_load.isEmpty():
        load_trip_files(files_to_load, warehouse, extend_master=True)
    if not hidden_files.isEmpty():
        append_rows(
            hidden_files.select("path", "length"), warehouse, _SEEN_HIDDEN_FILES_TABLE
        )
