import hashlib
import random

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from riderisk.llm.queries import archived_pages
from riderisk.llm.seekable import FrameReader
from riderisk.llm.warc import read_records, write_archive
from riderisk.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests.llm.corpus import generate_words
from tests.support import assert_rows, frame

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture
def archive(spark, tmp_path):
    rng = random.Random(14)
    rows = [
        (page_id, f"http://example.com/{page_id}", " ".join(generate_words(rng, 150)))
        for page_id in range(60)
    ]
    pages_df = frame(spark, PAGES_SCHEMA, rows).coalesce(1)
    return rows, write_archive(
        pages_df, str(tmp_path), frame_bytes=4000, bundle_bytes=10_000
    )


def test_bundles_are_valid_zstandard_with_seek_table(archive, tmp_path):
    rows, index_df = archive
    bundles = list(tmp_path.glob("*.warc.zst"))
    assert len(bundles) > 1 and index_df.count() == len(rows)
    for bundle in bundles:
        stream = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        with bundle.open("rb") as file:
            reader = FrameReader(file)
            frames = [reader.read(frame_index) for frame_index in range(len(reader))]
        assert b"".join(frames) == stream.read()
        for entry in index_df.filter(index_df.bundle == bundle.name).collect():
            record = frames[entry.frame][entry.offset : entry.offset + entry.length]
            assert (
                record.startswith(b"WARC/1.1\r\n")
                and entry.record_id.encode() in record
            )
            assert record.endswith(rows[entry.page_id][2].encode() + b"\r\n\r\n")


def test_reads_record_without_decompressing_other_frames(archive, tmp_path):
    rows, index_df = archive
    # Deliberately corrupt the first frame.
    with (tmp_path / index_df.filter("page_id = 0").first().bundle).open("r+b") as file:
        file.seek(40)
        file.write(b"damage")
    records_df = read_records(index_df.filter("page_id = 9"), str(tmp_path))
    assert_rows(records_df.selectExpr("page_id", "url", "string(payload)"), [rows[9]])
    with pytest.raises(PythonException):
        read_records(index_df.filter("page_id = 0"), str(tmp_path)).collect()


def test_write_fails_if_archive_exists(spark, archive, tmp_path):
    with pytest.raises(AnalysisException):
        write_archive(frame(spark, PAGES_SCHEMA, []), str(tmp_path))


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, -1])
def test_handles_revisit_records_and_edge_case_rows(
    spark, tmp_path, set_limit, broadcast_bytes
):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    set_limit(ROWS_PER_TASK, 2)
    large = "é" * 500
    small = "x" * 999
    huge = "WARC/1.1\r\n\r\n" * 200_000
    cases = [
        (1, large, 7),
        (7, large, None),
        (7, large, None),
        (3, large, 7),
        (None, large, 7),
    ]
    cases += [
        (4, small, None),
        (5, small, None),
        (0, None, None),
        (8, "", None),
        (9, huge, None),
    ]
    rows = [
        (page_id, None if page_id == 3 else "http://é.example/a b\r\nX: 1", html)
        for page_id, html, _ in cases
    ]
    pages_df = frame(spark, PAGES_SCHEMA, rows).withColumns(
        {"payload": F.lit(1), "response": F.lit(1)}
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if target_id else "response",
            target_id,
        )
        for page_id, html, target_id in cases
        for payload in [(html or "").encode()]
    ]
    assert_rows(archived_pages(spark, str(tmp_path)), expected)


def test_handles_empty_input(spark, tmp_path):
    index_df = write_archive(frame(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert read_records(index_df, str(tmp_path)).isEmpty()
