"""Test that WARC files round-trip regardless of block boundaries. The records and corruption are synthetic."""

import gzip
import hashlib
import tracemalloc
from functools import partial

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from leaguetally.llm.warc_blocks import WarcBlock
from leaguetally.llm.warc_reader import build_page_inventory, read_warc
from leaguetally.llm.warc_writer import write_warc
from leaguetally.operators import joins
from tests.helpers import assert_same_rows
from tests.llm.made_up import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def record(content: bytes, length: int | None = None) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nNote: two\r\n lines\r\ncontent-length: {length or len(content)}\r\n\r\n"
    return header.encode() + content + b"\r\n\r\n"


@pytest.mark.parametrize(
    "broadcast_bytes, compress", [(joins.BROADCAST_BYTES, False), (0, True)]
)
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, monkeypatch, broadcast_bytes, compress
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    large_html = "é" * 500
    small_html = "x" * 999
    embedded_warc = (record(b"quoted") * 3).decode()
    html_by_id = {
        1: large_html,
        2: large_html,
        3: large_html,
        None: large_html,
        4: small_html,
        5: small_html,
        6: None,
        7: "",
        8: embedded_warc,
        9: "y" * 2**21,
    }
    url_by_id = {
        4: "http://a.example/\r\n\r\nContent-Length: 0",
        5: "http://a.example/" + "long" * 20_000,
    }
    pages = [
        (page_id, url_by_id.get(page_id), html) for page_id, html in html_by_id.items()
    ]
    pages += pages[1:3]
    write_warc(
        with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA)),
        str(tmp_path),
        compress=compress,
    )
    records_df = read_warc(spark, str(tmp_path), block_bytes=50_000)

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 3)
            if html == large_html and page_id != 3
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_same_rows(build_page_inventory(records_df), expected)
    archive_bytes = b"".join(path.read_bytes() for path in tmp_path.iterdir())
    assert (gzip.decompress(archive_bytes) if compress else archive_bytes).count(
        large_html.encode()
    ) == 2


@pytest.mark.parametrize("block_bytes", [7, 150, 10**6])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, block_bytes):
    payloads = [
        record(b"a") + record(record(b"b")),
        b"",
        # This embedded record ends at the same offset as its enclosing record, so a real record follows it.
        record(b"c")[:-4],
        record(b"d", length=10**9) + b"WARC/1.1\r\n",
        record(b"e") * 4,
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(map(record, payloads)))
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_text("not an archive")
    rows = read_warc(spark, str(tmp_path), block_bytes).orderBy("offset").collect()
    assert [row.payload for row in rows] == payloads
    assert rows[0].fields["note"] == "two lines"


def test_ignores_gzip_members_embedded_in_payloads(spark, tmp_path):
    gzip_uncompressed = partial(gzip.compress, compresslevel=0)
    payloads = [
        gzip_uncompressed(record(b"quoted")) * 9,
        b"x" * 100_000,
        b"\x1f\x8b\x08",
    ]
    (tmp_path / "one.warc.gz").write_bytes(
        b"".join(gzip_uncompressed(record(content)) for content in payloads)
    )
    assert [
        row.payload
        for row in read_warc(spark, str(tmp_path), 700).orderBy("offset").collect()
    ] == payloads


@pytest.mark.parametrize(
    "content",
    [record(b"a") + record(b"b" * 300)[:-9], record(b"a") + b"?" * 200 + record(b"b")],
)
def test_truncated_or_corrupt_archive_fails_job(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(
        PythonException,
        match=f"broken.warc has no whole WARC record at byte {len(record(b'a'))}",
    ):
        read_warc(spark, str(tmp_path), block_bytes=250).collect()


def test_handles_empty_input_and_rejects_non_empty_output_directory(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "none"))
    assert build_page_inventory(read_warc(spark, str(tmp_path / "none"))).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))


def test_scans_embedded_archive_with_bounded_memory():
    decompressed_size = 2**28
    # A record as it appears inside a gzip member written without compression.
    raw_record = record(gzip.compress(bytes(decompressed_size)))
    block = WarcBlock(pa.BufferReader(raw_record), "crawl.warc.gz", 0, len(raw_record))
    tracemalloc.start()
    try:
        candidates = list(block.candidates())
        _, peak_memory = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert candidates == [(raw_record.index(b"\x1f\x8b"), len(raw_record) - 4)]
    assert peak_memory < decompressed_size / 2
