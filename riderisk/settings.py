"""Size thresholds that control how work is partitioned. They affect query plans, never results.

Each is a regular Spark session config and can be set with ``--conf`` or ``spark.conf.set``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table to broadcast.
BROADCAST_BYTES = IntSetting("spark.riderisk.broadcastBytes", 64 << 20)

# Maximum number of rows a task should hold at once, e.g. the rows for one join key.
ROWS_PER_TASK = IntSetting("spark.riderisk.rowsPerTask", 4_000_000)

# Uncompressed bytes of source CSV read per task.
BYTES_PER_TASK = IntSetting("spark.riderisk.bytesPerTask", 128 << 20)

# Number of state store partitions for a streaming aggregation. Fixed when the stream first starts.
STATE_PARTITIONS = IntSetting("spark.riderisk.statePartitions", 16)
