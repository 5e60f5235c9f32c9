"""A merge-on-read table for streaming upserts, backed by plain Parquet files.

Each micro-batch appends the new values of its changed keys, tagged with the batch ID, and readers
take the latest row per key. Write cost is therefore proportional to the changes, and nothing is
overwritten. A batch replayed after a restart appends identical rows, which are deduplicated on
read.

To keep read cost from growing over time, batches are grouped into generations, one directory each.
The first batch of a generation also snapshots all other keys into it. Only the latest two
generations are listed and read. A running stream deletes the expired generations it created; those
left by previous runs are never read again and can be deleted at any time.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from riderisk.operators.versions import get_latest_versions
from riderisk.storage.files import resolve_hadoop_path
from riderisk.storage.tables import empty_frame, table_path

# Retain one more generation than is read so that in-flight readers can finish.
_RETAINED_GENERATIONS = 3


@dataclass(frozen=True)
class LiveTable:
    """The name, schema and key of a table in a stream's output directory."""

    name: str
    schema: str
    key: Sequence[str]
    generation_batches: int = 50

    def folder(self, output_dir: str, generation: int) -> str:
        """Return the directory path for a generation."""
        return f"{table_path(output_dir, self.name)}/generation={generation}"

    def generations(self, spark: SparkSession, output_dir: str) -> list[int]:
        """List the stored generations, oldest first."""
        filesystem, root = resolve_hadoop_path(spark, table_path(output_dir, self.name))
        statuses = filesystem.listStatus(root) if filesystem.exists(root) else []
        name_parts = [status.getPath().getName().partition("=") for status in statuses]
        return sorted(int(value) for key, _, value in name_parts if key == "generation")

    def history(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Return the recent versions of every key, each with its ``batch_id``."""
        schema = f"{self.schema}, batch_id bigint"
        # The latest generation's first batch may have been interrupted; the previous generation is complete.
        paths = [
            self.folder(output_dir, n) for n in self.generations(spark, output_dir)[-2:]
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(spark, schema)
        )

    def latest(self, history: DataFrame) -> DataFrame:
        """Return the latest row per key from the given ``history`` rows."""
        return get_latest_versions(history, self.key, "batch_id").drop("batch_id")

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Return the current state of the table."""
        return self.latest(self.history(spark, output_dir))


@dataclass
class LiveWriter:
    """Writes a live table for a single run of a streaming query."""

    table: LiveTable
    output_dir: str
    _begun: list[int] = field(default_factory=list)

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert the rows changed by a batch. Batch -1 holds the initial values."""
        spark, table = changes.sparkSession, self.table
        generation, batch_offset = divmod(max(batch_id, 0), table.generation_batches)
        rows = changes.selectExpr("*", f"{batch_id:d}L AS batch_id")
        if generation and not batch_offset:
            prior_history = table.history(spark, self.output_dir).filter(
                f"batch_id < {batch_id}"
            )
            rows = rows.unionByName(
                get_latest_versions(prior_history, table.key, "batch_id")
            )
        if generation not in table.generations(spark, self.output_dir):
            self._begun.append(generation)
        rows.write.parquet(table.folder(self.output_dir, generation), mode="append")
        while len(self._begun) > _RETAINED_GENERATIONS:
            filesystem, path = resolve_hadoop_path(
                spark, table.folder(self.output_dir, self._begun.pop(0))
            )
            filesystem.delete(path, True)
