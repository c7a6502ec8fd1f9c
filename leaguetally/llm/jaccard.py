"""Exact Jaccard similarity self-join over documents' word shingles, using count-vector R-trees.

Documents with identical shingle sets are deduplicated to one representative. `jaccard_routing` partitions
their count vectors into cells so that every similar pair shares a cell, and R-trees find the candidate pairs
whose overlap upper bound is high enough. Candidates are grouped into connected components. Only then are
texts shuffled, each to a single cluster, where the candidate pairs are verified against the actual sets.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, max_by, struct, when

from leaguetally.llm.batches import configure_arrow_batch_size
from leaguetally.llm.corpus import join_with_size_check, deduplicate_by_key
from leaguetally.llm.count_tree import count_vector, overlap_upper_bound
from leaguetally.llm.jaccard_routing import assign_cells, compute_signatures
from leaguetally.llm.jaccard_tiles import OverlapFn, TileJoinConfig, link_cells
from leaguetally.llm.shingles import shingle_sets
from leaguetally.operators.graphs import connected_components
from leaguetally.operators.joins import join_group_summary
from leaguetally.storage.scratch import materialise

DOCUMENTS_PER_TILE = 256


class JaccardJoin(NamedTuple):
    """``members`` maps each ``doc_id`` to ``n_shingles`` and a ``representative``; ``links`` pairs representatives."""

    members: DataFrame
    links: DataFrame


def find_jaccard_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_documents: int = DOCUMENTS_PER_TILE,
) -> JaccardJoin:
    """Return each document's representative and all representative pairs ``a`` < ``b`` that meet the threshold.

    ``similarity`` is computed on a text's distinct shingles of ``width`` words (the whole text if it is
    shorter), compared by 58-bit hashes. The representative is the smallest id with the same shingle set.
    Documents with no words or a null id are never linked. Rows are deduplicated by id, keeping the maximum text.
    """
    members, links = _run_similarity_join(
        docs, width, threshold, tile_documents, every_pair=True
    )
    ordered_pairs = links.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b"), "similarity"
    )
    return JaccardJoin(members, ordered_pairs.distinct())


def find_jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_documents: int = DOCUMENTS_PER_TILE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``.

    The component id is the smallest id reachable through `find_jaccard_pairs`. A document with no links
    is its own component.
    """
    members, links = _run_similarity_join(
        docs, width, threshold, tile_documents, every_pair=False
    )
    components = connected_components(links).toDF("representative", "component")
    labelled = members.join(components, "representative", "left")
    return labelled.select(
        "doc_id",
        "n_shingles",
        coalesce("component", "representative").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component from `find_jaccard_components`.

    All columns are preserved. Rows that share an id are kept or dropped together.
    """
    duplicates = find_jaccard_components(docs, width, threshold).filter(
        col("doc_id") != col("component_id")
    )
    return join_with_size_check(
        docs, materialise(duplicates.select("doc_id")), ["doc_id"], "anti"
    )


def _run_similarity_join(
    docs: DataFrame, width: int, threshold: float, tile_documents: int, every_pair: bool
) -> JaccardJoin:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must lie in (0, 1] and a shingle have a word at least"
        )
    configure_arrow_batch_size()
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id"
    )
    signatures = compute_signatures(texts, width, min_similarity)
    members = materialise(_assign_representatives(signatures))
    sizes = members.select("doc_id", "n_shingles")

    duplicate_ids = members.filter(col("doc_id") != col("representative")).select(
        "doc_id"
    )
    cells = assign_cells(
        join_with_size_check(
            signatures.dropna(subset="doc_id"), duplicate_ids, ["doc_id"], "left_anti"
        )
    )
    vectors = signatures.select("doc_id", col("counts").alias("content"))
    candidate_links = link_cells(
        cells.join(sizes, "doc_id"),
        vectors,
        TileJoinConfig(_read_counts, min_similarity, tile_documents),
    )

    verify_config = TileJoinConfig(
        partial(_read_texts, width), min_similarity, tile_documents, every_pair
    )
    clusters = _build_candidate_clusters(candidate_links).join(sizes, "doc_id")
    return JaccardJoin(
        members, link_cells(clusters, texts.toDF("doc_id", "content"), verify_config)
    )


def _assign_representatives(signatures: DataFrame) -> DataFrame:
    is_linkable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    min_ids = (
        signatures.filter(is_linkable)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"))
    )
    representative = (
        when(is_linkable, col("first")).otherwise(col("doc_id")).alias("representative")
    )
    return join_group_summary(signatures, min_ids, ["fingerprint"]).select(
        "doc_id", "n_shingles", representative
    )


def _build_candidate_clusters(candidate_links: DataFrame) -> DataFrame:
    """Build one cell per connected component of the candidate links, with its most linked document as the pivot."""
    components = materialise(connected_components(candidate_links))
    in_degrees = (
        candidate_links.groupBy(col("b").alias("node")).count().join(components, "node")
    )
    pivots = in_degrees.groupBy("component").agg(
        max_by("node", struct("count", "node")).alias("cell")
    )
    return join_group_summary(components, pivots, ["component"]).select(
        "cell", col("node").alias("doc_id")
    )


def _read_counts(contents: pa.Array) -> tuple[list[np.ndarray], OverlapFn]:
    vectors = [np.frombuffer(counts, np.uint8) for counts in contents.to_pylist()]
    return vectors, lambda left, right: overlap_upper_bound(
        vectors[left], vectors[right]
    )


def _read_texts(width: int, contents: pa.Array) -> tuple[list[np.ndarray], OverlapFn]:
    sets = list(shingle_sets(contents, width))

    def count_overlap(left: int, right: int) -> int:
        return int(
            np.count_nonzero(
                sets[right].take(sets[right].searchsorted(sets[left]), mode="clip")
                == sets[left]
            )
        )

    return list(map(count_vector, sets)), count_overlap
