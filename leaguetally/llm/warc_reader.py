"""Read WARC files of any size in parallel by verifying the chain of record boundaries.

A payload may embed complete WARC records, so a task that starts mid-file cannot distinguish top-level
records from embedded ones. It emits every candidate with the offset where the next record would start.
The top-level records are exactly those reachable from the start of the file. Pointer jumping finds them,
first within each block and then across blocks, using O(log n) joins for n blocks.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, least, length, lit, sha1

from leaguetally.llm.flat_files import split_into_blocks, list_flat_files
from leaguetally.llm.warc_blocks import WarcBlock
from leaguetally.llm.warc_writer import GZIP_SUFFIX, PAGE_ID_FIELD, SUFFIX
from leaguetally.operators.joins import join_group_summary, repartition_across_cores
from leaguetally.storage.folder import Folder
from leaguetally.storage.paths import qualify_path
from leaguetally.storage.scratch import materialise

BLOCK_BYTES = 8 * 1024 * 1024
RECORDS_PER_BATCH = 128


def read_warc(
    spark: SparkSession, input_dir: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` records as ``path``, ``offset``, ``fields`` and ``payload``.

    Field names are lowercased. The payload is the body for HTTP messages and the full record content
    otherwise. An empty file or directory yields no records. A truncated or corrupt file fails the job with
    its name and the offset, rather than silently dropping the remaining records.
    """
    root = qualify_path(spark, input_dir)
    files_df = list_flat_files(spark, input_dir, SUFFIX, GZIP_SUFFIX)
    exits_df = split_into_blocks(files_df, block_bytes).mapInArrow(
        partial(_find_exit_offsets, root), "path string, offset long, target long"
    )
    max_blocks = files_df.agg(F.max(ceil(col("size") / block_bytes))).first()[0] or 1
    entries_df = _find_reachable_offsets(
        files_df.withColumn("offset", lit(0).cast("long")), exits_df, max_blocks - 1
    )
    block_end = least(col("offset") - col("offset") % block_bytes + block_bytes, "size")
    spans_df = entries_df.filter(col("offset") < col("size")).select(
        "path", "offset", block_end.alias("end")
    )
    schema = "path string, offset long, fields map<string, string>, payload binary"
    return repartition_across_cores(spans_df, "path", "offset").mapInArrow(
        partial(_read_records, root), schema
    )


def build_page_inventory(records_df: DataFrame) -> DataFrame:
    """List response and revisit records by ``page_id``, with the size and SHA-1 computed from the stored payload.

    Revisits inherit these values and ``refers_to`` from their response; all are null if the response is missing.
    """
    fields = col("fields")
    payload_cols = ["payload_bytes", "payload_digest"]
    metadata_df = materialise(
        records_df.select(
            fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response_id"
            ),
        )
    )
    responses_df, revisits_df = (
        metadata_df.filter(col("record_type") == kind)
        for kind in ("response", "revisit")
    )
    originals_df = responses_df.select(
        "response_id", col("page_id").alias("refers_to"), *payload_cols
    ).distinct()
    resolved_df = join_group_summary(
        revisits_df.drop(*payload_cols), originals_df, ["response_id"]
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "response_id"
    )


def _find_reachable_offsets(
    starts_df: DataFrame, edges_df: DataFrame, max_hops: int
) -> DataFrame:
    """Return the offsets reachable within ``max_hops`` of the start offsets. Each pass doubles the jump length."""
    if not max_hops:
        return starts_df
    join_keys = ["path", "offset"]
    edges_df = materialise(edges_df)
    entries_df = (
        starts_df.select(join_keys).union(edges_df.select("path", "target")).distinct()
    )
    reachable_df = starts_df
    jumps_df = edges_df.join(entries_df, join_keys, "semi")
    for _ in range(max_hops.bit_length()):
        jumps_df = materialise(jumps_df)
        targets_df = (
            reachable_df.join(jumps_df, join_keys)
            .withColumn("offset", col("target"))
            .drop("target")
        )
        reachable_df = materialise(reachable_df.unionByName(targets_df))
        jumps_df = jumps_df.toDF("path", "offset", "via").join(
            jumps_df.toDF("path", "via", "target"), ["path", "via"]
        )
        jumps_df = jumps_df.drop("via")
    return reachable_df


def _find_exit_offsets(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the offset where each candidate's record chain exits its block, omitting chains that end inside it."""
    folder = Folder(root)
    schema = pa.schema(
        {"path": pa.string(), "offset": pa.int64(), "target": pa.int64()}
    )
    for block in (row for batch in batches for row in batch.to_pylist()):
        with folder.open(block["path"]) as file:
            candidates = list(
                WarcBlock(
                    file, block["path"], block["start"], block["end"]
                ).candidates()
            )
        offsets, next_offsets = np.array(candidates, np.int64).reshape(-1, 2).T
        next_indices = np.minimum(
            np.searchsorted(offsets, next_offsets), len(offsets) - 1
        )
        pointers = np.where(
            offsets[next_indices] == next_offsets, next_indices, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            pointers = pointers[pointers]
        has_exit = next_offsets[pointers] >= block["end"]
        yield pa.record_batch(
            [
                [block["path"]] * has_exit.sum(),
                offsets[has_exit],
                next_offsets[pointers][has_exit],
            ],
            schema,
        )


def _read_records(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(root)
    fields_type = pa.map_(pa.string(), pa.string())
    schema = pa.schema(
        {
            "path": pa.string(),
            "offset": pa.int64(),
            "fields": fields_type,
            "payload": pa.binary(),
        }
    )
    for span in (row for batch in batches for row in batch.to_pylist()):
        with folder.open(span["path"]) as file:
            records = WarcBlock(
                file, span["path"], span["offset"], span["end"]
            ).records()
            while chunk := list(itertools.islice(records, RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, schema)
