"""Read and write web archives as seekable Zstandard bundles.

Each task packs its WARC records into independent frames, and frames into bundle files that end
with a seek table. An index table maps each record id to its bundle, frame and offset within the
frame, so reading a record decompresses only one frame.

Bundles are content-addressed and committed by a rename, and the index is written last. A retried
task can therefore leave an orphaned bundle, but never an incorrect or duplicate record.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.llm.arrays import split_by_budget, split_batches_by_size
from riderisk.llm.seekable import FrameReader, build_seek_table
from riderisk.operators.joins import lookup_join
from riderisk.storage.files import resolve_hadoop_path, resolve_filesystem, open_file
from riderisk.storage.scratch import stage
from riderisk.storage.tables import table_path

INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame long, offset long, length long"
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, payload_digest string,"
    " refers_to string, payload binary"
)

_INDEX_TABLE = "record_index"
# Record constants from the WARC 1.1 and HTTP standards.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_READ_BYTES_PER_TASK = 64 << 20


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 32 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row to a directory with no existing archive and return the index.

    The payload is the UTF-8 encoded html, with null treated as empty. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` is stored as a
    response and the rest as revisit records that refer to it. Null ids sort lowest. Rows with the
    same id, url and html produce identical records. Frames grow to fit oversized records. Spaces
    and control characters in urls are percent-encoded. Empty input produces an empty index. Other
    columns are ignored.
    """
    spark = pages.sparkSession
    archive_uri = _qualify_path(spark, archive_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _BundleWriter(frame_bytes)
        for batch in split_batches_by_size(batches, "payload"):
            for page in batch.to_pylist():
                writer.add(
                    page["record_id"], page["page_id"], _format_record(page, warc_date)
                )
                if writer.size >= bundle_bytes:
                    yield writer.save(archive_uri)
                    writer = _BundleWriter(frame_bytes)
        if writer.entries:
            yield writer.save(archive_uri)

    index = _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, INDEX_SCHEMA
    )
    index.write.parquet(table_path(archive_dir, _INDEX_TABLE))
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's index of record locations; see ``INDEX_SCHEMA``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(
        table_path(archive_dir, _INDEX_TABLE)
    )


def read_records(index: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records for any subset of an archive's index; see ``RECORD_SCHEMA``.

    Only the frames containing those records are read. ``payload_digest`` is the payload's
    hex-encoded SHA-1; a digest mismatch on a response raises an error. Revisit records have no
    payload and hold the record id of their response in ``refers_to``.
    """
    spark = index.sparkSession
    archive_uri = _qualify_path(spark, archive_dir)

    def fetch_records(entries: list[dict]) -> Iterator[tuple]:
        for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
            with open_file(f"{archive_uri}/{bundle}") as file:
                reader = FrameReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    decompressed = reader.read(frame_index)
                    for offset, length in map(
                        itemgetter("offset", "length"), frame_entries
                    ):
                        yield _parse_record(decompressed[offset : offset + length])

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_by_budget(batch["length"].to_numpy(), 4 << 20):
                yield _to_record_batch(
                    fetch_records(batch.slice(start, end - start).to_pylist()),
                    RECORD_SCHEMA,
                )

    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _READ_BYTES_PER_TASK
    )
    location_columns = ["bundle", "frame", "offset", "length"]
    partitioned_index = index.select(*location_columns).repartition(
        num_partitions, "bundle", "frame"
    )
    return partitioned_index.sortWithinPartitions(*location_columns).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``record_id, page_id, url, payload`` and, for revisits, the original ``response``."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = (
        pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
        .withColumn("content", F.sha2("payload", 256))
        .withColumn(
            "record_id",
            _name_based_uuid(F.to_json(F.struct("page_id", "url", "content"))),
        )
    )
    payload_groups = (
        records.filter(F.length("payload") >= min_revisit_bytes)
        .select("content", F.struct("page_id", "record_id", "url").alias("record"))
        .groupBy("content")
        .agg(F.max("record").alias("response"), F.count("*").alias("copies"))
    )
    responses = stage(payload_groups.filter("copies > 1").drop("copies"), "responses")
    joined = lookup_join(
        records, responses.frame, ["content"], "left", lookup_bytes=responses.bytes
    )
    revisit_target = F.when(
        F.col("response.record_id") != F.col("record_id"), F.col("response")
    )
    return joined.select(
        "record_id", "page_id", "url", "payload", revisit_target.alias("response")
    )


def _name_based_uuid(name: Column) -> Column:
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "urn:uuid:$1-$2-3$3-8$4-$5")


def _qualify_path(spark: SparkSession, directory: str) -> str:
    filesystem, path = resolve_hadoop_path(spark, directory)
    return filesystem.makeQualified(path).toString()


def _format_record(page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    response = page["response"]
    block = (
        _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        + _BLANK_LINE
        + (b"" if response else payload)
    )
    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _format_header_url(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": response and _REVISIT_PROFILE,
        "WARC-Refers-To": response and f"<{response['record_id']}>",
        "WARC-Refers-To-Target-URI": response and _format_header_url(response["url"]),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _format_header_url(url: str | None) -> str:
    return (
        _PLACEHOLDER_URL
        if url is None
        else _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)
    )


def _parse_record(record: bytes) -> tuple:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    record_id = fields["WARC-Record-ID"].strip("<>")
    url = fields["WARC-Target-URI"]
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if hashlib.sha1(payload).digest() != digest:
            raise ValueError(
                f"The payload of record {record_id} does not match its digest."
            )
    return (
        record_id,
        fields["WARC-Type"],
        int(fields["Page-ID"]) if "Page-ID" in fields else None,
        None if url == _PLACEHOLDER_URL else url,
        digest.hex(),
        fields.get("WARC-Refers-To", "").strip("<>") or None,
        payload,
    )


def _to_record_batch(rows: Iterable[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.replace(" long", " int64").split(",")]
    columns = zip(fields, zip(*rows))
    return pa.record_batch(
        {name: pa.array(values, dtype) for (name, dtype), values in columns}
    )


class _BundleWriter:
    """Buffers and compresses records in memory, then writes them as one bundle file."""

    def __init__(self, frame_bytes: int):
        self.entries: list[tuple] = []
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._compressed = bytearray()
        self._open_frame = bytearray()
        self._frame_sizes: list[tuple[int, int]] = []

    @property
    def size(self) -> int:
        return len(self._compressed)

    def add(self, record_id: str, page_id: int | None, record: bytes) -> None:
        location = len(self._frame_sizes), len(self._open_frame), len(record)
        self.entries.append((record_id, page_id, location))
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._end_frame()

    def save(self, archive_uri: str) -> pa.RecordBatch:
        """Write the bundle file and return its index rows."""
        if self._open_frame:
            self._end_frame()
        self._compressed += build_seek_table(self._frame_sizes)
        filename = f"{hashlib.sha256(self._compressed).hexdigest()[:32]}.warc.zst"
        filesystem, archive_dir = resolve_filesystem(archive_uri)
        filesystem.create_dir(archive_dir)
        temp_path = f"{archive_dir}/.{uuid.uuid4().hex}.part"
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            file.write(self._compressed)
        filesystem.move(temp_path, f"{archive_dir}/{filename}")
        rows = (
            (record_id, page_id, filename, *location)
            for record_id, page_id, location in self.entries
        )
        return _to_record_batch(rows, INDEX_SCHEMA)

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._frame_sizes.append((len(frame), len(self._open_frame)))
        self._compressed += frame
        self._open_frame = bytearray()
