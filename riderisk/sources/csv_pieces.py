"""Read CSV members as input splits, so that a large file is processed by many tasks.

A split (or piece) is a byte range. It contains the records that begin in ``(start, stop]``, so
every record belongs to exactly one split. A zipped member can only be read from its start, so it is
a single split. Python only decompresses and finds record boundaries, using the ``csv_fields``
grammar. Records are passed to Spark as raw bytes, and are decoded and parsed into fields there.
"""

import codecs
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from riderisk.functions.csv_fields import QUOTED_FIELD, QUOTED_TEXT
from riderisk.settings import BYTES_PER_TASK
from riderisk.sources.archives import DAMAGE_ERRORS, describe_error, member_opener
from riderisk.storage.files import open_file

_BLOCK_BYTES = 1 << 20
_MIN_TASK_BYTES = 8 << 20

# A quoted field that is still open after this many bytes is treated as unterminated.
_MAX_RECORD_BYTES = 64 << 20

_FIELD = rf"(?:{QUOTED_FIELD})?+[^,\n]*+"
_MULTILINE_RECORD = re.compile(rf"({_FIELD}(?:,{_FIELD})*+)\n?".encode())
_CLOSING_QUOTES = re.compile(rf'"(?<![^,\n]"){QUOTED_TEXT}("?)'.encode())

_BLOCKS = pa.schema(
    {
        "header": pa.string(),
        "records": pa.list_(pa.binary()),
        "records_before": pa.int64(),
        "filled_records": pa.int64(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class Workload:
    """Task sizing for a CSV read: the bytes per task and the number of tasks."""

    task_bytes: int
    tasks: int

    @classmethod
    def of(cls, spark: SparkSession, total_bytes: int) -> "Workload":
        """Size tasks for ``total_bytes``, going below the limit if needed to use every core."""
        cores = spark.sparkContext.defaultParallelism
        target_bytes = max(total_bytes // (3 * cores), _MIN_TASK_BYTES)
        task_bytes = min(BYTES_PER_TASK.get(spark), target_bytes)
        return cls(task_bytes, max(cores, math.ceil(total_bytes / task_bytes)))

    def split(self, members: DataFrame) -> DataFrame:
        """Explode members (``path, entries, size_bytes``) into splits with ``start, stop``."""
        num_splits = f"IF(size(entries) = 0, greatest(1, ceil(size_bytes / {self.task_bytes})), 1)"
        split_size = f"ceil(size_bytes / {num_splits})"
        return (
            members.withColumn(
                "piece", F.expr(f"explode(sequence(0L, {num_splits} - 1))")
            )
            .selectExpr(
                "*",
                f"piece * {split_size} AS start",
                f"(piece + 1) * {split_size} AS stop",
            )
            .drop("piece")
        )

    def spread(self, splits: DataFrame, *group_cols: str) -> DataFrame:
        """Repartition splits, packing those with equal ``group_cols`` into consecutive tasks."""
        keys = ", ".join(group_cols)
        running_bytes = f"sum(stop - start) OVER (PARTITION BY {keys} ORDER BY path, entries, start)"
        task_offset = f"({running_bytes} - (stop - start) DIV 2) DIV {self.task_bytes}"
        task_id = F.expr(f"int(pmod(hash({keys}) + {task_offset}, {self.tasks}))")
        return (
            splits.withColumn("task", task_id)
            .repartitionById(self.tasks, "task")
            .drop("task")
        )


def with_quote_state(splits: DataFrame) -> DataFrame:
    """Add ``in_quotes``: whether the first line that begins in a split continues a quoted field.

    Each split is scanned for both initial states. Its end state is either constant, equal to the
    initial state, or its inverse. A split's initial state therefore follows from the last preceding
    split with a constant end state and the number of inversions since.
    """
    schema = f"{splits.schema.toDDL()}, opens boolean, stays_open boolean"
    window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline = F.last(
        F.expr("IF(opens = stays_open, int(opens) + flips, NULL)"), ignorenulls=True
    )
    return (
        splits.mapInArrow(_scan_quotes, schema)
        .withColumn(
            "flips", F.count_if(F.expr("opens AND NOT stays_open")).over(window)
        )
        .withColumn(
            "in_quotes",
            (F.col("flips") + F.nvl(baseline.over(window), F.lit(0))) % 2 == 1,
        )
        .drop("opens", "stays_open", "flips")
    )


def read_splits(splits: DataFrame, *, multiline: bool) -> DataFrame:
    """Read each split's records in blocks of about 1 MB, keeping the split's columns.

    A block contains the member's ``header``, its ``records`` without line terminators, its record
    offset within the split (``records_before``) and its non-empty record count
    (``filled_records``). Every split yields at least one block. With ``multiline``, a newline
    inside quotes does not end a record. An empty or corrupt member yields a block with an
    ``error``. A storage error fails the task, which Spark then retries.
    """

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split_indices, blocks, buffered_bytes = [], [], 0
            for split_index, block in _read_batch(batch, multiline):
                split_indices.append(split_index)
                blocks.append(block)
                buffered_bytes += block["bytes"]
                if buffered_bytes >= _BLOCK_BYTES:
                    yield _with_blocks(batch.take(split_indices), blocks)
                    split_indices, blocks, buffered_bytes = [], [], 0
            if blocks:
                yield _with_blocks(batch.take(split_indices), blocks)

    schema = StructType([*splits.schema, *from_arrow_schema(_BLOCKS)])
    return splits.sortWithinPartitions("path", "entries").mapInArrow(
        read_batches, schema
    )


def _with_blocks(splits: pa.RecordBatch, blocks: list[dict]) -> pa.RecordBatch:
    columns = splits.columns + pa.RecordBatch.from_pylist(blocks, _BLOCKS).columns
    return pa.record_batch(columns, names=splits.schema.names + _BLOCKS.names)


def _read_batch(splits: pa.RecordBatch, multiline: bool) -> Iterator[tuple[int, dict]]:
    with member_opener() as open_member:
        for index, piece in enumerate(splits.to_pylist()):
            try:
                with open_member(piece["path"], *piece["entries"]) as stream:
                    yield from (
                        (index, block)
                        for block in _read_piece(stream, piece, multiline)
                    )
            except DAMAGE_ERRORS as error:
                yield index, {"records": [], "error": describe_error(error), "bytes": 0}


def _read_piece(stream: BinaryIO, piece: dict, multiline: bool) -> Iterator[dict]:
    first_record = _read_to_record_end(stream, False, multiline)
    if not first_record:
        raise EOFError("the file is empty")
    header = _parse_records(first_record.removeprefix(codecs.BOM_UTF8), multiline)[0]
    records_before = 0
    for chunk in _read_split_chunks(stream, piece, multiline):
        records = _parse_records(chunk, multiline) if chunk else []
        yield {
            "header": header.decode(errors="replace"),
            "records": records,
            "records_before": records_before,
            "filled_records": len(records) - records.count(b""),
            "bytes": len(chunk),
        }
        records_before += len(records)


def _read_split_chunks(
    stream: BinaryIO, piece: dict, multiline: bool
) -> Iterator[bytes]:
    """Yield chunks of complete records. The stream must be positioned just after the header."""
    if piece["start"] >= stream.tell():
        _skip_to_line_after(stream, piece["start"])
        if piece.get("in_quotes"):
            _read_to_record_end(stream, True, multiline)
    if stream.tell() > piece["stop"]:
        yield b""
    while (remaining := piece["stop"] - stream.tell()) >= 0:
        chunk = _read_lines(stream, remaining)
        if multiline and _ends_in_quotes(chunk, False):
            chunk += _read_to_record_end(stream, True, multiline)
        yield chunk
        if not chunk:
            break


def _skip_to_line_after(stream: BinaryIO, position: int) -> None:
    stream.seek(position)
    stream.readline()


def _read_lines(stream: BinaryIO, remaining: int) -> bytes:
    """Read up to ``remaining`` bytes, capped at one block, then continue to the next line end."""
    return stream.read(min(remaining, _BLOCK_BYTES)) + stream.readline()


def _ends_in_quotes(lines: bytes, starts_in_quotes: bool) -> bool:
    return _CLOSING_QUOTES.findall(b'"' * starts_in_quotes + lines)[-1:] == [b""]


def _read_to_record_end(stream: BinaryIO, in_quotes: bool, multiline: bool) -> bytes:
    """Read from the start of a line to the end of its record."""
    record = bytearray()
    while line := stream.readline():
        record += line
        if not (in_quotes := multiline and _ends_in_quotes(line, in_quotes)):
            break
        if len(record) > _MAX_RECORD_BYTES:
            raise ValueError("a quoted field does not end")
    return bytes(record)


def _parse_records(chunk: bytes, multiline: bool) -> list[bytes]:
    if multiline:
        return [
            record.removesuffix(b"\r") for record in _MULTILINE_RECORD.findall(chunk)
        ]
    return (
        chunk.removesuffix(b"\n")
        .removesuffix(b"\r")
        .replace(b"\r\n", b"\n")
        .split(b"\n")
    )


def _scan_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        opens, stays_open = zip(*map(_get_end_quote_states, batch.to_pylist()))
        yield batch.append_column("opens", opens).append_column(
            "stays_open", stays_open
        )


def _get_end_quote_states(piece: dict) -> list[bool]:
    """Return whether a split ends in quotes for each initial state: unquoted, then quoted."""
    states = [False, True]
    # Skip each file's last split (the only one, for small files), as its end state is never used.
    if (stop := piece["stop"]) < piece["size_bytes"]:
        with open_file(piece["path"]) as stream:
            if piece["start"]:
                _skip_to_line_after(stream, piece["start"])
            while stream.tell() <= stop and (
                chunk := _read_lines(stream, stop - stream.tell())
            ):
                transitions = {
                    state: _ends_in_quotes(chunk, state) for state in set(states)
                }
                states = [transitions[state] for state in states]
    return states
