"""Exact top-k maximum inner product search for any number of queries and items.

Items are sorted by descending norm and split into bands. Each query block first searches the highest-norm
band, which gives each query a score threshold (``floor``). A block then searches only the bands whose
maximum norm could meet one of its thresholds, and `pruned_search` prunes further within each (block, band) tile.
Neither side is broadcast, and no task holds more than one block and one band.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
)

from leaguetally.llm.batches import sum_over_batches
from leaguetally.llm.corpus import join_with_size_check, deduplicate_by_key
from leaguetally.llm.pruned_search import (
    LOWEST,
    BOUND_TOLERANCE,
    Vectors,
    prepare_vectors,
    search,
)
from leaguetally.operators.joins import repartition_across_cores
from leaguetally.operators.ranking import with_row_number
from leaguetally.storage.scratch import materialise

ITEMS_PER_BAND = 16_384
QUERIES_PER_BLOCK = 4_096
# Fraction of the items' total squared norm captured by the leading dimensions used in partial sums.
LEADING_ENERGY = 0.85


class _Basis(NamedTuple):
    rotation: np.ndarray
    leading: int


def quantised(embedding: Column, scale: int = 64) -> Column:
    """Quantise each component to ``floor(scale * x)``. Return null for a null vector or any null or non-finite component."""
    components = embedding.cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(components, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    band_size: int = ITEMS_PER_BAND,
    block_size: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` items, or all if there are fewer: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Items with the query's own id are excluded, and
    ties are broken by the smaller id. Rows with a null id, vector or component are dropped, and duplicate
    ids keep the maximum row. Shorter vectors are zero-padded. Scores saturate at 64 bits.
    """
    if k < 1:
        raise ValueError("k must be 1 at least")
    item_bands = _assign_sorted_buckets(
        _clean_vectors(items), desc("norm"), band_size, "band"
    )
    dimensions, last_band = item_bands.agg(F.max(size("vector")), F.max("band")).first()
    search_items = partial(
        _search_tiles,
        item_bands,
        _compute_singular_basis(item_bands, dimensions or 1),
        k,
    )

    query_blocks = _assign_sorted_buckets(
        _clean_vectors(queries).withColumn("floor", lit(LOWEST)),
        col("norm"),
        block_size,
        "block",
    )
    candidates = search_items(
        query_blocks,
        materialise(
            query_blocks.select("block", lit(0).cast("long").alias("band")).distinct()
        ),
    )
    if last_band:
        candidates = materialise(candidates)
        query_blocks = _assign_sorted_buckets(
            _update_score_thresholds(query_blocks, candidates, k),
            col("least_norm"),
            block_size,
            "block",
        )
        candidates = candidates.union(
            search_items(
                query_blocks, _find_candidate_tiles(query_blocks, item_bands, last_band)
            )
        )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid = typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    return deduplicate_by_key(
        materialise(valid.withColumn("norm", sqrt(squared_norm))), "vec_id"
    )


def _assign_sorted_buckets(
    df: DataFrame, order: Column, bucket_size: int, bucket_column: str
) -> DataFrame:
    """Sort rows into zero-based buckets of ``bucket_size`` rows. Ties may be split across buckets."""
    numbered = with_row_number(
        df.drop(bucket_column), [], [order, "vec_id"], bucket_column
    )
    return materialise(
        numbered.withColumn(
            bucket_column, floor((col(bucket_column) - 1) / bucket_size)
        )
    )


def _compute_singular_basis(items: DataFrame, dimensions: int) -> _Basis:
    """Compute the items' right singular vectors from their Gram matrix, ordered by descending singular value."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        matrix = _to_matrix(batch["vector"], dimensions).astype(np.float64)
        return (matrix.T @ matrix).ravel()

    rotation, energy, _ = np.linalg.svd(
        sum_over_batches(
            items.select("vector"), compute_gram_matrix, dimensions**2
        ).reshape(dimensions, -1)
    )
    return _Basis(
        rotation,
        int(np.searchsorted(np.cumsum(energy), LEADING_ENERGY * energy.sum())) + 1,
    )


def _update_score_thresholds(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Raise ``floor`` to each query's k-th best score so far and add ``least_norm``, the minimum item norm to reach it."""
    kth_score = when(count("*") == k, F.min("score")).alias("kth")
    joined = queries.join(
        candidates.groupBy(col("query_id").alias("vec_id")).agg(kth_score),
        "vec_id",
        "left",
    )
    min_norm = when(
        col("kth") > 0, (1 - BOUND_TOLERANCE) * col("kth") / col("norm")
    ).otherwise(0.0)
    return joined.withColumns(
        {"floor": coalesce("kth", "floor"), "least_norm": min_norm}
    ).drop("kth")


def _find_candidate_tiles(
    queries: DataFrame, items: DataFrame, last_band: int
) -> DataFrame:
    blocks = queries.groupBy("block").agg(F.min("least_norm").alias("least_norm"))
    bands = items.groupBy("band").agg(F.max("norm").alias("longest"))
    tiles = blocks.withColumn(
        "band", explode(sequence(lit(1), lit(last_band).cast("long")))
    )
    return materialise(
        tiles.join(bands, "band")
        .filter("longest >= least_norm")
        .select("block", "band")
    )


def _search_tiles(
    items: DataFrame, basis: _Basis, k: int, queries: DataFrame, tiles: DataFrame
) -> DataFrame:
    def to_vectors(table: pa.Table) -> Vectors:
        return prepare_vectors(
            table["vec_id"].to_numpy(),
            _to_matrix(table["vector"], len(basis.rotation)),
            *basis,
        )

    def search_tile(query_block: pa.Table, item_band: pa.Table) -> pa.Table:
        candidates = search(
            to_vectors(query_block),
            query_block["floor"].to_numpy(),
            to_vectors(item_band),
            k,
        )
        return pa.table(list(candidates.T), names=["query_id", "vec_id", "score"])

    def group_by_tile(df: DataFrame, key: str, *extra_columns: str):
        replicated = join_with_size_check(
            df.select(key, "vec_id", "vector", *extra_columns), tiles, [key]
        )
        return repartition_across_cores(
            replicated.toDF(*replicated.columns), "block", "band"
        ).groupBy("block", "band")

    cogrouped = group_by_tile(queries, "block", "floor").cogroup(
        group_by_tile(items, "band")
    )
    return cogrouped.applyInArrow(search_tile, "query_id long, vec_id long, score long")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to the items' dimensionality. Neither changes the inner products."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]
