"""Flat token files for training: little-endian token ids with a separator after each document and no index.

`count_tokens` recovers document lengths. Tasks scan file blocks for separators, and a prefix scan over
one summary row per block resolves the documents that span multiple blocks.
"""

import base64
import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    posexplode,
)

from leaguetally.llm.batches import slice_by_bytes
from leaguetally.llm.flat_files import (
    split_into_blocks,
    list_flat_files,
    write_flat_files,
)
from leaguetally.storage.folder import Folder
from leaguetally.storage.paths import qualify_path
from leaguetally.storage.scratch import materialise

SUFFIX = ".tokens"
TOKENS_PER_BLOCK = 4 * 1024 * 1024
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The regex that public byte-level BPE vocabularies use to split text before merging.
PRETOKENISER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Much longer whitespace runs cause a stack overflow in the tokeniser's regex engine.
MAX_WHITESPACE_RUN = 100_000


class Vocabulary(NamedTuple):
    """The contents of a BPE rank file. The first id after its ranks is the document separator."""

    rank_file: bytes

    @property
    def separator(self) -> int:
        return len(self.rank_file.splitlines())

    @property
    def token_bytes(self) -> int:
        return 2 if self.separator < 2**16 else 4


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``.tiktoken`` rank file, by default from ``TOKENIZER_DIR``. Only the driver needs the file."""
    return Vocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)).read_bytes()
    )


def write_token_files(
    docs_df: DataFrame, output_dir: str, vocabulary: Vocabulary
) -> DataFrame:
    """Tokenise ``text`` into a new or empty directory and return each ``doc_id`` with its ``path`` and ``ordinal``.

    Null text produces no tokens, rows are not deduplicated, and special-token strings in the text are
    encoded as ordinary tokens.
    """
    texts_df = docs_df.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    # Sort deterministically so that a retried task writes identical bytes.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
    files_df = write_flat_files(
        sorted_df, output_dir, SUFFIX, partial(_tokenise_batches, vocabulary)
    )
    return files_df.select("path", posexplode("ids").alias("ordinal", "doc_id"))


def count_tokens(
    spark: SparkSession,
    input_dir: str,
    separator: int,
    token_bytes: int = 2,
    block_tokens: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Return ``path``, ``ordinal``, ``first_token`` and ``n_tokens`` for each document in the ``.tokens`` files.

    Separators are not counted, so consecutive separators delimit a document of 0 tokens. Tokens after a file's
    last separator form a document with ``terminated`` set to false. An empty file or directory yields no
    documents, and a file truncated mid-token fails the job.
    """
    scan_blocks = partial(
        _find_document_ends, qualify_path(spark, input_dir), separator, token_bytes
    )
    schema = "path string, size long, start long, ends array<long>"
    blocks_df = split_into_blocks(
        list_flat_files(spark, input_dir, SUFFIX), block_tokens * token_bytes
    )
    boundaries_df = materialise(blocks_df.mapInArrow(scan_blocks, schema))

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries_df = boundaries_df.select(
        "path", "start", F.size("ends").alias("found"), array_max("ends").alias("last")
    )
    cumulative_df = summaries_df.select(
        "path",
        "start",
        coalesce(F.sum("found").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last").over(preceding_window), lit(-1)).alias("end_before"),
    )
    prev_ends = F.slice(
        array_prepend("ends", col("end_before")), 1, F.size("ends")
    ).alias("previous")
    spans_df = boundaries_df.join(cumulative_df, ["path", "start"]).select(
        "path",
        "size",
        "documents_before",
        posexplode(arrays_zip(prev_ends, "ends")).alias("place", "span"),
    )
    return spans_df.select(
        "path",
        (col("documents_before") + col("place")).alias("ordinal"),
        (col("span.previous") + 1).alias("first_token"),
        (col("span.ends") - col("span.previous") - 1).alias("n_tokens"),
        (col("span.ends") * token_bytes < col("size")).alias("terminated"),
    )


def _tokenise_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[bytes]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.rank_file.splitlines())
    }
    encoding = tiktoken.Encoding(
        "corpus", pat_str=PRETOKENISER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    separator = np.array([vocabulary.separator], np.uint32)
    dtype = f"<u{vocabulary.token_bytes}"
    for texts in (
        chunk for batch in batches for chunk in slice_by_bytes(batch["text"])
    ):
        token_arrays = []
        for text in texts.to_pylist():
            token_arrays += [
                *map(encoding.encode_to_numpy, _split_long_whitespace_runs(text)),
                separator,
            ]
        yield np.concatenate(token_arrays).astype(dtype).tobytes()


def _split_long_whitespace_runs(text: str) -> list[str]:
    if len(text) <= MAX_WHITESPACE_RUN:
        return [text]
    runs = re.finditer(r"\s{64,}", text)
    splits = [
        pos
        for run in runs
        for pos in range(
            run.start() + MAX_WHITESPACE_RUN, run.end(), MAX_WHITESPACE_RUN
        )
    ]
    return [text[start:end] for start, end in zip([0, *splits], [*splits, len(text)])]


def _find_document_ends(
    root: str, separator: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document end positions, as token offsets from the start of the file."""
    folder = Folder(root)
    schema = pa.schema(
        {
            "path": pa.string(),
            "size": pa.int64(),
            "start": pa.int64(),
            "ends": pa.list_(pa.int64()),
        }
    )
    for block in (row for batch in batches for row in batch.to_pylist()):
        path = block["path"]
        size = block["size"]
        start = block["start"]
        if size % width:
            raise ValueError(f"{path} ends within a token")
        with folder.open(path) as file:
            tokens = np.frombuffer(
                file.read_at(block["end"] - start, start), f"<u{width}"
            )
        ends = np.flatnonzero(tokens == separator) + start // width
        if block["end"] == size and tokens[-1] != separator:
            ends = np.append(ends, size // width)
        yield pa.record_batch([[path], [size], [start], [ends]], schema)
