"""Stage intermediate tables in the cluster's shared checkpoint directory.

Materializing an intermediate result truncates its lineage, protects it from executor loss, and lets
later steps check its size before deciding whether to broadcast it.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riderisk.storage.files import resolve_hadoop_path
from riderisk.storage.tables import Table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}

_scope_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


@dataclass(frozen=True)
class ScratchTable(Table):
    """A temporary table stored in a dedicated directory."""

    _folder: str

    def discard(self) -> None:
        """Delete the table's files immediately instead of on scope exit."""
        _remove(self.frame.sparkSession, self._folder)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    scratch_path = (
        f"{_get_scratch_root(spark).rstrip('/')}/riderisk-{label}-{uuid.uuid4().hex}"
    )
    _scope_folders.get([]).append(scratch_path)
    return scratch_path


def stage(df: DataFrame, label: str, *, large_rows: bool = False) -> ScratchTable:
    """Eagerly materialize ``df`` into a new scratch table.

    With ``large_rows``, write small row groups so that many tasks can read each output file.
    """
    options = _SMALL_ROW_GROUP_OPTIONS if large_rows else {}
    return _write(df, new_scratch_path(df.sparkSession, label), **options)


def replace_staged(
    previous: ScratchTable | None, df: DataFrame, label: str
) -> ScratchTable:
    """Stage the next iteration's result, then discard the previous one."""
    staged = stage(df, label)
    if previous is not None:
        previous.discard()
    return staged


def stage_result(
    spark: SparkSession, label: str, job: Callable[[], DataFrame]
) -> ScratchTable:
    """Stage the result of a multi-step job and clean up its intermediate tables."""
    scratch_path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return _write(job(), scratch_path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of completed steps' shuffle files before the next large shuffle.

    Spark deletes them when their plans are garbage-collected, which can otherwise take 30 minutes.
    """
    # Listeners retain the last query's plan until another query has run.
    spark.range(1, numPartitions=1).collect()
    spark._jvm.System.gc()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the paths allocated by ``new_scratch_path`` within this scope.

    Results may read from those paths, so write or collect them before the block ends. Outside
    any scope, scratch tables persist until the checkpoint directory is cleared.
    """
    scratch_paths: list[str] = []
    token = _scope_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for scratch_path in scratch_paths:
            _remove(spark, scratch_path)


def _write(df: DataFrame, scratch_path: str, **options: int) -> ScratchTable:
    df.write.options(**options).parquet(scratch_path)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(scratch_path)
    return ScratchTable(staged_df, scratch_path)


def _remove(spark: SparkSession, scratch_path: str) -> None:
    filesystem, path = resolve_hadoop_path(spark, scratch_path)
    filesystem.delete(path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    # In local mode all tasks run on one machine, so they can share a local temp directory.
    temp_dir = tempfile.mkdtemp(prefix="riderisk-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
