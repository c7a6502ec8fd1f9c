"""Read CSV files of any size as splits, each holding the header followed by complete records.

Quoted fields may contain newlines, so a task cannot tell whether a line start is a record boundary.
Each block is therefore scanned twice, assuming it starts outside and then inside quotes. A sequential pass
over the block summaries then selects the correct scan for each block and determines the split boundaries.
"""

import codecs
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, lit, make_valid_utf8, sequence

from leaguetally.operators.joins import repartition_across_cores
from leaguetally.storage.folder import Folder
from leaguetally.storage.listing import with_content
from leaguetally.storage.paths import qualify_path

PIECE_BYTES = 8 * 1024 * 1024
READ_AHEAD_BYTES = 64 * 1024

# Matches one record using the rules in `functions.csv_text`. Group 1 matches if the data ends inside quotes.
_RECORD = re.compile(
    rb'(?:\r?\n)*+(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+(?:"|(\Z))|")++\n?'
)
_SUMMARY_SCHEMA = "path string, size long, start long, quoted boolean, first long, records long, ends_quoted boolean"
_SPLIT_SCHEMA = "path string, start long, end long, records_before long, header binary"


def read_csv_splits(files: DataFrame, root: str) -> DataFrame:
    """Read files, given by ``path`` and ``size``, as ``csv_text`` splits with ``start`` and ``records_before`` offsets.

    A file that fits in one split is returned whole.
    """
    is_large = col("size") > PIECE_BYTES
    splits = files.filter(~is_large).selectExpr(
        "path", "0L start", "size end", "0L records_before", "X'' header"
    )
    if not files.filter(is_large).isEmpty():
        splits = splits.union(
            _cut(files.filter(is_large), qualify_path(files.sparkSession, root))
        )
    text = make_valid_utf8(concat("header", "content").cast("string")).alias("csv_text")
    return with_content(repartition_across_cores(splits, "path", "start"), root).select(
        "path", "start", "records_before", text
    )


def _cut(files: DataFrame, root: str) -> DataFrame:
    offsets = sequence(lit(0), col("size") - 1, lit(PIECE_BYTES).cast("long"))
    blocks = repartition_across_cores(
        files.select("path", explode(offsets).alias("start")), "path", "start"
    )
    summaries = blocks.mapInArrow(
        partial(_summarise_blocks, root, PIECE_BYTES), _SUMMARY_SCHEMA
    )
    return summaries.groupBy("path").applyInArrow(
        lambda group: _resolve_splits(root, group), _SPLIT_SCHEMA
    )


def _summarise_blocks(
    root: str, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan the lines that start in each block under both initial quote states.

    Each summary holds the offset of the ``first`` new record and the number of new ``records``.
    """
    folder = Folder(root)
    for block in (row for batch in batches for row in batch.to_pylist()):
        with folder.open(block["path"]) as file:
            start, end = (
                _find_line_start(file, block["start"] + offset)
                for offset in (0, block_bytes)
            )
            lines, size = file.read_at(end - start, start), file.size()
        for in_quotes in (False, True):
            data = (
                b'"' + lines
                if in_quotes
                else lines if start else lines.removeprefix(codecs.BOM_UTF8)
            )
            ends, ends_quoted = _find_record_ends(data)
            first_offset = start + ends[0] - 1 if in_quotes else start
            summary = {
                "quoted": in_quotes,
                "first": first_offset,
                "records": len(ends) - in_quotes,
                "ends_quoted": ends_quoted,
            }
            yield pa.RecordBatch.from_pylist(
                [{"path": block["path"], "size": size, **block, **summary}]
            )


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    while 0 < offset < file.size():
        if (
            newline_index := file.read_at(READ_AHEAD_BYTES, offset - 1).find(b"\n")
        ) >= 0:
            return offset + newline_index
        offset += READ_AHEAD_BYTES
    return min(offset, file.size())


def _find_record_ends(data: bytes) -> tuple[list[int], bool]:
    ends, ends_quoted = [], False
    while record := _RECORD.match(data, ends[-1] if ends else 0):
        ends.append(record.end())
        ends_quoted = record[1] is not None
    return ends, ends_quoted


def _resolve_splits(root: str, summaries: pa.Table) -> pa.Table:
    path = summaries["path"][0].as_py()
    size = summaries["size"][0].as_py()
    with Folder(root).open(path) as file:
        header = _read_header(file)
    scans = summaries.sort_by(
        [("start", "ascending"), ("quoted", "ascending")]
    ).to_pylist()
    splits = [
        {"path": path, "start": 0, "end": size, "records_before": 0, "header": b""}
    ]
    in_quotes = False
    record_count = 0
    for unquoted_scan, quoted_scan in zip(scans[::2], scans[1::2]):
        block = quoted_scan if in_quotes else unquoted_scan
        if record_count and block["records"]:
            splits[-1]["end"] = block["first"]
            splits.append(
                dict(
                    path=path,
                    start=block["first"],
                    end=size,
                    records_before=record_count - 1,
                    header=header,
                )
            )
        in_quotes = block["ends_quoted"]
        record_count = record_count + block["records"]
    return pa.Table.from_pylist(splits)


def _read_header(file: pa.NativeFile) -> bytes:
    length = READ_AHEAD_BYTES
    while True:
        data = file.read_at(length, 0).removeprefix(codecs.BOM_UTF8)
        record = _RECORD.match(data)
        if length >= file.size() or (record and record.end() < len(data)):
            return codecs.BOM_UTF8 + (record[0] if record else b"")
        length *= 2
