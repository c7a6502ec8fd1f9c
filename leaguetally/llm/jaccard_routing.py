"""Assign documents to cells so that every pair meeting a Jaccard threshold shares at least one cell.

This is prefix filtering: under any global shingle ordering, two similar sets share a shingle in their
prefixes. A document is therefore assigned to the cell of each prefix shingle that also appears in another
document's prefix. Rare shingles sort first, so boilerplate does not generate candidates.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, min_by, pmod, posexplode, shiftleft

from leaguetally.llm.batches import sum_over_batches
from leaguetally.llm.count_tree import count_vector
from leaguetally.llm.shingles import shingle_sets
from leaguetally.storage.scratch import materialise

# Number of counters in the shingle frequency sketch. Affects performance only, never the result.
SKETCH_CELLS = 1 << 20


def compute_signatures(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute ``n_shingles``, the set ``fingerprint``, ``counts`` and prefix shingles (``leading``) per ``doc_id``."""
    counts = sum_over_batches(
        texts.select("text"), partial(_count_shingles, width), SKETCH_CELLS
    )
    # Most counters hold only rare shingles. These share the lowest frequency level, where long shingles sort first.
    levels = np.log2(1 + counts / (1.5 * np.median(counts) + 4)).astype(np.uint8)
    schema = "doc_id long, n_shingles long, fingerprint binary, counts binary, leading array<long>"
    return materialise(
        texts.mapInArrow(
            partial(_compute_batch_signatures, width, threshold, levels), schema
        )
    )


def assign_cells(signatures: DataFrame) -> DataFrame:
    """Return the distinct (``cell``, ``doc_id``) assignments.

    A cell is keyed by its pivot: the member whose prefix has the shingle earliest, and which therefore has
    the least unique text. Near-duplicates get the same pivot for most shingles, so they share few cells.
    """
    postings = signatures.select(
        "doc_id", posexplode("leading").alias("place", "shingle")
    )
    sort_key = shiftleft(col("place").cast("long"), 32) + pmod("doc_id", lit(2**32))
    pivots = postings.groupBy("shingle").agg(
        min_by("doc_id", sort_key).alias("cell"), count("*").alias("n")
    )
    shared_shingles = materialise(pivots.filter(col("n") > 1).drop("n"))
    return postings.join(shared_shingles, "shingle").select("cell", "doc_id").distinct()


def _count_shingles(width: int, batch: pa.RecordBatch) -> np.ndarray:
    counts = np.zeros(SKETCH_CELLS, np.int32)
    for shingles in shingle_sets(batch["text"], width):
        counts[_sketch_indices(shingles)] += 1
    return counts


def _sketch_indices(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (SKETCH_CELLS - 1)


def _compute_batch_signatures(
    width: int,
    threshold: Fraction,
    levels: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = []
        fingerprints = []
        counts = []
        prefixes = []
        for shingles in shingle_sets(batch["text"], width):
            max_missing = len(shingles) - math.ceil(threshold * len(shingles))
            prefix_indices = np.argsort(
                levels[_sketch_indices(shingles)], kind="stable"
            )[: max_missing + 1]
            sizes.append(len(shingles))
            fingerprints.append(xxhash.xxh3_128_digest(shingles))
            counts.append(count_vector(shingles).tobytes())
            prefixes.append(shingles[prefix_indices].view(np.int64))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(sizes, pa.int64()),
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "counts": pa.array(counts, pa.binary()),
                "leading": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )
