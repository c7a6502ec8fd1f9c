"""Self-join the documents in each cell, using one count-vector R-tree per bounded-size tile.

A large cell is first joined within each tile, with the pivot replicated to every tile. Members that connect
to the pivot are already in one component, so only the remaining ones probe the other tiles. The cost of a
large group of near-duplicates is therefore linear in its size, and its pairs are never enumerated.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from leaguetally.llm.corpus import join_with_size_check
from leaguetally.llm.count_tree import vectors_to_points, build_tree, search_tree
from leaguetally.operators.joins import join_group_summary, repartition_across_cores
from leaguetally.storage.scratch import materialise

# A document uses one tile slot per this many shingles, so long documents use several.
SHINGLES_PER_SLOT = 4096
ASSIGNMENT_COLUMNS = ["n_shingles", "doc_id", "indexed", "probing"]

OverlapFn = Callable[[int, int], int]


class TileJoinConfig(NamedTuple):
    """Tile join settings. ``read`` converts a tile's contents to count vectors and an index-based overlap function."""

    read: Callable[[pa.Array], tuple[list[np.ndarray], OverlapFn]]
    threshold: Fraction
    tile_documents: int
    every_pair: bool = False


def link_cells(
    members: DataFrame, contents: DataFrame, join: TileJoinConfig
) -> DataFrame:
    """Return links (``a``, ``b``) that form the same connected components as all similar pairs within cells.

    ``members`` has ``cell``, ``doc_id`` and ``n_shingles``; ``contents`` has each document's ``content``. A
    cell is keyed by the id of its pivot member. With ``every_pair``, the links are the similar pairs
    themselves, with their ``similarity``, and may contain duplicates.
    """
    tiled_members = _assign_tiles(members, join)
    links = _compute_links(_build_intra_tile_assignments(tiled_members), contents, join)
    unresolved = tiled_members.filter(
        (col("tiles") > 1) & (col("doc_id") != col("cell"))
    )
    if unresolved.isEmpty():
        return links
    if not join.every_pair:
        linked_to_pivot = links.filter(col("b") == col("cell")).select(
            "cell", col("a").alias("doc_id")
        )
        unresolved = unresolved.join(linked_to_pivot, ["cell", "doc_id"], "left_anti")
    probes = _assign_tiles(unresolved.drop("tile", "tiles"), join)
    return links.union(
        _compute_links(
            _build_cross_tile_assignments(tiled_members, probes), contents, join
        )
    )


def _assign_tiles(members: DataFrame, join: TileJoinConfig) -> DataFrame:
    """Add the number of ``tiles`` each cell needs and the ``tile`` each member hashes to."""
    members = materialise(members)
    slots = ceil(col("n_shingles") / SHINGLES_PER_SLOT)
    tile_counts = members.groupBy("cell").agg(
        ceil(F.sum(slots) / join.tile_documents).alias("tiles")
    )
    return materialise(
        join_group_summary(members, tile_counts, ["cell"]).withColumn(
            "tile", pmod(xxhash64("doc_id"), "tiles")
        )
    )


def _build_intra_tile_assignments(tiled_members: DataFrame) -> DataFrame:
    """Assign each member to its own tile and the pivot to every tile, on both the build and probe sides."""
    pivot_tiles = when(col("doc_id") == col("cell"), sequence(lit(0), col("tiles") - 1))
    assignments = tiled_members.select(
        "cell",
        explode(pivot_tiles.otherwise(array("tile"))).alias("tile"),
        "doc_id",
        "n_shingles",
    )
    return assignments.withColumns(
        {"party": lit(0), "indexed": lit(True), "probing": lit(True)}
    )


def _build_cross_tile_assignments(
    tiled_members: DataFrame, probes: DataFrame
) -> DataFrame:
    """Pair each probe-side group (``party``) with every build-side tile in its cell."""
    probes = probes.withColumnsRenamed({"tile": "party", "tiles": "parties"})
    build_side = join_group_summary(
        tiled_members, probes.select("cell", "parties").distinct(), ["cell"], "inner"
    )
    probe_side = join_group_summary(
        probes, tiled_members.select("cell", "tiles").distinct(), ["cell"], "inner"
    )
    build_side = build_side.withColumns(
        {"party": explode(sequence(lit(0), col("parties") - 1)), "indexed": lit(True)}
    )
    probe_side = probe_side.withColumns(
        {"tile": explode(sequence(lit(0), col("tiles") - 1)), "indexed": lit(False)}
    )
    assignments = build_side.unionByName(probe_side).drop("tiles", "parties")
    return assignments.withColumn("probing", ~col("indexed"))


def _compute_links(
    assignments: DataFrame, contents: DataFrame, join: TileJoinConfig
) -> DataFrame:
    group_keys = ["cell", "tile", "party"]
    assignment = struct(*ASSIGNMENT_COLUMNS, "content")
    assigned_docs = repartition_across_cores(
        join_with_size_check(contents, materialise(assignments), ["doc_id"]),
        *group_keys,
    )
    tiles = assigned_docs.groupBy(group_keys).agg(
        sort_array(collect_list(assignment)).alias("seats")
    )
    return materialise(
        tiles.mapInArrow(
            partial(_link_tiles, join), "cell long, a long, b long, similarity double"
        )
    )


def _link_tiles(
    join: TileJoinConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "cell": pa.int64(),
            "a": pa.int64(),
            "b": pa.int64(),
            "similarity": pa.float64(),
        }
    )
    for batch in batches:
        for cell, assignments in zip(batch["cell"].to_pylist(), batch["seats"]):
            sizes = assignments.values.field("n_shingles").to_numpy()
            passes_size_filter = (
                sizes[:-1] * join.threshold.denominator
                >= sizes[1:] * join.threshold.numerator
            )
            if passes_size_filter.any() and (
                links := list(_find_tile_links(join, cell, assignments.values))
            ):
                yield pa.RecordBatch.from_pylist(links, schema)


def _find_tile_links(
    join: TileJoinConfig, cell: int, assignments: pa.StructArray
) -> Iterator[dict]:
    """Yield all similar pairs if ``every_pair``, else link members to their component root (pivot or smallest id)."""
    sizes, ids, indexed, probing = (
        assignments.field(name).tolist() for name in ASSIGNMENT_COLUMNS
    )
    if not any(indexed):
        return
    vectors, overlap_fn = join.read(assignments.field("content"))
    points = vectors_to_points(vectors)
    tree = build_tree(points, np.flatnonzero(indexed))

    roots = list(ids)
    for left, right in search_tree(
        tree, points, np.flatnonzero(probing), join.threshold
    ):
        if roots[left] == roots[right] or (probing[right] and right < left):
            continue
        overlap = overlap_fn(left, right)
        similarity = Fraction(overlap, sizes[left] + sizes[right] - overlap)
        if similarity < join.threshold:
            continue
        if join.every_pair:
            yield {
                "cell": cell,
                "a": ids[left],
                "b": ids[right],
                "similarity": float(similarity),
            }
        else:
            new_root, old_root = sorted(
                (roots[left], roots[right]), key=lambda root: (root != cell, root)
            )
            roots = [new_root if root == old_root else root for root in roots]
    yield from (
        {"cell": cell, "a": doc_id, "b": root}
        for doc_id, root in zip(ids, roots)
        if doc_id != root
    )
