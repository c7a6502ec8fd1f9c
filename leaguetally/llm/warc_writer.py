"""Write web pages as WARC 1.1 archives with payload deduplication."""

import gzip
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    when,
)

from leaguetally.llm.batches import slice_by_bytes
from leaguetally.llm.flat_files import write_flat_files
from leaguetally.operators.joins import lookup_join
from leaguetally.storage.scratch import materialise

SUFFIX, GZIP_SUFFIX = ".warc", ".warc.gz"
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    date: str = UNKNOWN_DATE,
    compress: bool = False,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` gets the response
    record and the others get revisit records. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and null ids rank lowest. Duplicate rows produce identical records. Empty input writes no files.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    duplicates_df = (
        captures_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("captures"))
        .filter(col("captures") > 1)
    )
    joined_df = lookup_join(
        captures_df,
        materialise(duplicates_df.drop("captures")),
        ["digest"],
        ["page_id"],
        "left",
    )
    # Sort deterministically so that a retried task writes identical bytes.
    records_df = joined_df.select(
        "page_id", _format_record(date).alias("record")
    ).sortWithinPartitions("page_id", "record")
    write_flat_files(
        records_df,
        output_dir,
        GZIP_SUFFIX if compress else SUFFIX,
        partial(_serialise_records, compress),
    )


def _format_record(date: str) -> Column:
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    escaped_url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": date,
        "WARC-Target-URI": coalesce(escaped_url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header) + length(body),
    }
    return concat(
        _format_header("WARC/1.1", fields), http_header, body, lit(b"\r\n\r\n")
    )


def _format_header(start_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Format a header as the start line, the non-null fields and a terminating blank line."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n")).cast("binary")


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so that a revisit can derive its response's id without a lookup."""
    name_hash = md5(concat_ws(":", page_id_col, "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialise_records(
    compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[bytes]:
    encode_record = (
        partial(gzip.compress, compresslevel=6, mtime=0) if compress else bytes
    )
    for batch in batches:
        for records in slice_by_bytes(batch["record"]):
            yield b"".join(map(encode_record, records.to_pylist()))
