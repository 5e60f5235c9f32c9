"""List source files recursively on executors, including empty and hidden files."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from riderisk.storage.files import resolve_hadoop_path, resolve_filesystem
from riderisk.storage.scratch import stage

_LISTING = "path string, source_file string, length long, is_folder boolean"
_BATCH_ROWS = 10_000


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of all files under ``folder`` as ``path, source_file, length``.

    The traversal is breadth-first, with each level's directories distributed across the cluster.
    """
    filesystem, path = resolve_hadoop_path(spark, folder)
    folders = spark.sql(
        "SELECT ? AS path", args=[filesystem.makeQualified(path).toString()]
    )
    levels = []
    while True:
        levels.append(
            stage(folders.mapInArrow(_list_folders, _LISTING), "listing").frame
        )
        folders = levels[-1].filter("is_folder")
        if folders.isEmpty():
            return (
                reduce(DataFrame.union, levels)
                .filter("NOT is_folder")
                .drop("is_folder")
            )
        folders = folders.repartition(spark.sparkContext.defaultParallelism, "path")


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for folder in (
        path.rstrip("/") for batch in batches for path in batch["path"].to_pylist()
    ):
        filesystem, fs_path = resolve_filesystem(folder)
        children = filesystem.get_file_info(fs.FileSelector(fs_path))
        for offset in range(0, len(children), _BATCH_ROWS):
            entries = children[offset : offset + _BATCH_ROWS]
            yield pa.record_batch(
                {
                    "path": [f"{folder}/{entry.base_name}" for entry in entries],
                    "source_file": [entry.base_name for entry in entries],
                    "length": pa.array([entry.size for entry in entries], "int64"),
                    "is_folder": [
                        entry.type == fs.FileType.Directory for entry in entries
                    ],
                }
            )
