"""List and open trip CSVs ("members") in source files: standalone, zipped or in nested ZIPs."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache, partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riderisk.functions.origin import extract_month, month_table_name, extract_region
from riderisk.storage.files import open_file

MEMBER_KEY = ["source_file", "csv_path"]

# Path fragments that identify macOS metadata entries in a ZIP.
JUNK_MARKERS = ("__MACOSX", "/._", ".DS_Store")

# Exceptions raised when reading a corrupt, encrypted or unsupported file. Storage failures raise
# ``StorageError``, which none of these match.
DAMAGE_ERRORS = (
    OSError,
    EOFError,
    ValueError,
    OverflowError,
    RuntimeError,
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
)

_SMALLEST_ZIP_BYTES = 22
_IN_MEMORY_BYTES = 64 << 20

_MEMBERS = pa.schema(
    {
        "path": pa.string(),
        "source_file": pa.string(),
        "entries": pa.list_(pa.string()),
        "size_bytes": pa.int64(),
        "reason": pa.string(),
        "error": pa.string(),
    }
)


def filter_trip_files(files: DataFrame) -> DataFrame:
    """Keep files whose ``source_file`` ends in ``.zip`` or ``.csv`` (case-sensitive)."""
    return files.where("endswith(source_file, '.zip') OR endswith(source_file, '.csv')")


def list_members(files: DataFrame) -> DataFrame:
    """Return one row per member of the trip files, with its target monthly table.

    Each input row has a ``source_file`` and either a ``path`` or ``file_bytes``. ``entries`` is the
    path from the file to the member through any nested ZIPs. An unreadable ZIP produces a row with
    ``reason`` and ``error`` set and does not affect other files. Duplicates of a ``source_file``
    and ``csv_path`` after the first are flagged the same way. CSV contents are not read.
    """
    schema = from_arrow_schema(_MEMBERS)
    if "file_bytes" in files.columns:
        members = filter_trip_files(files).mapInArrow(_list_in_memory_members, schema)
    else:
        num_partitions = files.sparkSession.sparkContext.defaultParallelism
        members = (
            filter_trip_files(files)
            .select("path", "source_file")
            .repartition(num_partitions, "path")
            .mapInArrow(_list_outer_entries, schema)
            # Listing nested ZIPs requires decompressing them, so distribute them across tasks.
            .repartition(num_partitions, "path", "entries")
            .sortWithinPartitions("path")
            .mapInArrow(_expand_nested_archives, schema)
        )
    enriched = members.withColumns(
        {
            "csv_path": F.expr(
                "IF(size(entries) = 0, source_file, array_join(entries, '/'))"
            ),
            "region": extract_region("source_file"),
            "yyyymm": extract_month(
                "coalesce(try_element_at(entries, -1), source_file)"
            ),
        }
    ).withColumn("table_name", month_table_name())
    key_window = Window.partitionBy(*MEMBER_KEY).orderBy("error", "path", "entries")
    is_duplicate = F.row_number().over(key_window) > 1
    error_msg = F.concat(
        F.lit("a member of that name is in "), F.first("path").over(key_window)
    )
    return enriched.withColumns(
        {
            "reason": F.coalesce("reason", F.when(is_duplicate, "duplicate_name")),
            "error": F.coalesce("error", F.when(is_duplicate, error_msg)),
        }
    )


def list_pending_members(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the ``list_members`` rows that are missing from the manifest or have an error."""
    loaded = manifest.select(*MEMBER_KEY, F.lit(True).alias("is_loaded")).distinct()
    members = list_members(files).join(loaded, MEMBER_KEY, "left")
    return members.where("is_loaded IS NULL OR error IS NOT NULL").drop("is_loaded")


@contextmanager
def member_opener() -> Iterator[Callable[..., BinaryIO]]:
    """Yield a function that opens ``(path, *entries)`` as a stream of uncompressed bytes.

    Open archives are held in an LRU cache to avoid rereading the ZIP directory for each member.
    """

    def open_member(path: str, *entries: str) -> BinaryIO:
        if not entries:
            return open_file(path)
        return _open_entry(open_archive(path, *entries[:-1]), entries[-1])

    @lru_cache(maxsize=3)
    def open_archive(*location: str) -> zipfile.ZipFile:
        return zipfile.ZipFile(open_member(*location))

    try:
        yield open_member
    finally:
        open_archive.cache_clear()


def describe_error(error: Exception) -> str:
    """Format a read error as its exception type and message."""
    return f"{type(error).__name__}: {error}"


def _is_archive(name: str) -> bool:
    return name.lower().endswith(".zip")


def _open_entry(archive: zipfile.ZipFile, name: str) -> BinaryIO:
    """Open an entry as a stream, buffering small nested ZIPs in memory for fast random access."""
    if _is_archive(name) and archive.getinfo(name).file_size <= _IN_MEMORY_BYTES:
        return io.BytesIO(archive.read(name))
    return archive.open(name)


def _list_in_memory_members(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = []
        for name, content in zip(batch["source_file"].to_pylist(), batch["file_bytes"]):
            file = {"source_file": name, "entries": []}
            members += _iter_members(
                file, partial(io.BytesIO, content.as_py()), nested=True
            )
        yield pa.RecordBatch.from_pylist(members, _MEMBERS)


def _list_outer_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with member_opener() as open_member:
        for batch in batches:
            members = []
            for file in batch.to_pylist():
                opener = partial(open_member, file["path"])
                members += _iter_members({**file, "entries": []}, opener, nested=False)
            yield pa.RecordBatch.from_pylist(members, _MEMBERS)


def _expand_nested_archives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with member_opener() as open_member:
        for batch in batches:
            members = []
            for entry in batch.to_pylist():
                if (
                    entry["entries"]
                    and _is_archive(entry["entries"][-1])
                    and not entry["error"]
                ):
                    opener = partial(open_member, entry["path"], *entry["entries"])
                    members += _iter_members(entry, opener, nested=True)
                else:
                    members.append(entry)
            yield pa.RecordBatch.from_pylist(members, _MEMBERS)


def _iter_members(
    file: dict, opener: Callable[[], BinaryIO], nested: bool
) -> Iterator[dict]:
    """Yield the members of a CSV or ZIP. Inner ZIPs are expanded if ``nested``, else listed."""
    try:
        with opener() as stream:
            # Read a streamed nested ZIP to the end once to verify its checksum.
            while isinstance(stream, zipfile.ZipExtFile) and stream.read(1 << 20):
                pass
            file_size = stream.seek(0, io.SEEK_END)
            if not _is_archive(file["source_file"]):
                yield {**file, "size_bytes": file_size}
                return
            if file_size < _SMALLEST_ZIP_BYTES:
                raise zipfile.BadZipFile(f"the file has only {file_size} bytes")
            archive = zipfile.ZipFile(stream)
            for info in archive.infolist():
                name = info.filename
                entry = {
                    **file,
                    "entries": [*file["entries"], name],
                    "size_bytes": info.file_size,
                }
                if not _is_trip_entry(name):
                    continue
                if info is not archive.getinfo(name):
                    yield {
                        **entry,
                        "reason": "duplicate_name",
                        "error": "it is in the ZIP again",
                    }
                elif nested and _is_archive(name):
                    yield from _iter_members(
                        entry, partial(_open_entry, archive, name), nested
                    )
                else:
                    yield entry
    except DAMAGE_ERRORS as error:
        yield {**file, "reason": "unreadable_zip", "error": describe_error(error)}


def _is_trip_entry(entry: str) -> bool:
    is_os_metadata = any(marker in entry for marker in JUNK_MARKERS)
    return entry.lower().endswith((".csv", ".zip")) and not is_os_metadata
