"""A block reads past its end offset only as far as its own records require. All test records are synthetic."""

import gzip
import itertools
import random

import pyarrow as pa
import pytest

from leaguetally.llm import warc_blocks
from leaguetally.llm.warc_blocks import READ_AHEAD_BYTES, WarcBlock


def make_record(payload: bytes, header_fields: bytes = b"") -> bytes:
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header_fields,
        len(payload),
        payload,
    )


def make_blocks(records: list[bytes], path: str, block_bytes: int) -> list[WarcBlock]:
    file = pa.BufferReader(b"".join(records))
    start_offsets = range(0, file.size(), block_bytes)
    return [
        WarcBlock(file, path, start, min(start + block_bytes, file.size()))
        for start in start_offsets
    ]


def get_record_offsets(records: list[bytes]) -> list[tuple[int, int]]:
    return list(itertools.pairwise(itertools.accumulate(map(len, records), initial=0)))


@pytest.mark.parametrize(
    "path, pack", [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_boundary_scan_does_not_buffer_large_payloads(path, pack):
    payloads = [
        b"small",
        b"WARC/1.1\r\nno field " + random.Random(0).randbytes(3_000_000),
        b"",
    ]
    records = [pack(make_record(payload)) for payload in payloads]
    blocks = make_blocks(records, path, 100_000)
    assert [
        span for block in blocks for span in block.candidates()
    ] == get_record_offsets(records)
    assert max(len(block.data) for block in blocks) <= 100_000 + READ_AHEAD_BYTES
    assert [record["payload"] for record in blocks[0].records()] == payloads[:2]


@pytest.mark.parametrize(
    "path, pack", [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_finds_long_headers_spanning_block_boundaries(monkeypatch, path, pack):
    monkeypatch.setattr(warc_blocks, "READ_AHEAD_BYTES", 10)
    monkeypatch.setattr(warc_blocks, "STREAM_BYTES", 25)
    header_fields = b"WARC-Target-URI: " + b"u" * 90 + b"\r\n\tfolded\r\nEmpty:\r\n"
    records = [pack(make_record(b"x" * size, header_fields)) for size in (0, 33, 1)]
    for block_bytes in range(1, 400):
        actual = [
            span
            for block in make_blocks(records, path, block_bytes)
            for span in block.candidates()
        ]
        assert actual == get_record_offsets(records)
