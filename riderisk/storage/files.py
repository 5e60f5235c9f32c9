"""Open source files on executors.

Spark's ``binaryFile`` source skips empty files and loads a whole file into one row, which rules out
archives above 2 GB. Instead, only paths go through Spark, and tasks open files with random access.
"""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_READ_AHEAD_BYTES = 256 << 10


class StorageError(Exception):
    """A storage failure that does not imply a corrupt file. The task should fail and be retried."""


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Resolve a location to a Hadoop file system and path, the same way Spark does."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or unescaped Hadoop-style URI to an Arrow file system and path."""
    scheme, separator, remainder = path.partition("://")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), (
            remainder if separator else path.removeprefix("file:")
        )
    authority, _, uri_path = remainder.partition("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/{quote(uri_path)}"
    )


def open_file(path: str) -> BinaryIO:
    """Open a file for random-access reads. Storage failures raise ``StorageError``."""
    return io.BufferedReader(_LazySeekFile(path), _READ_AHEAD_BYTES)


class _LazySeekFile(io.RawIOBase):
    """A file that seeks without I/O, so a bad offset in a corrupt file is not a storage error."""

    def __init__(self, path: str):
        self._path, self._position = path, 0
        with self._asking_store():
            filesystem, fs_path = resolve_filesystem(path)
            self._file = filesystem.open_input_file(fs_path)
            self._size = self._file.size()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("the position is before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        read_size = min(len(buffer), self._size - self._position)
        with self._asking_store():
            data = (
                self._file.read_at(read_size, self._position) if read_size > 0 else b""
            )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file = None
        super().close()

    @contextmanager
    def _asking_store(self) -> Iterator[None]:
        try:
            yield
        except (OSError, ValueError, RuntimeError) as error:
            raise StorageError(f"{self._path}: {error!r}") from error
