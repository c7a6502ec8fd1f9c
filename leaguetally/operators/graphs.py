"""Graph algorithms whose iteration count grows logarithmically with path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
)

from leaguetally.operators.joins import join_group_summary
from leaguetally.storage.scratch import materialise


def find_roots(parents: DataFrame) -> DataFrame:
    """Find each node's ``root`` and its distance in ``hops``, given a forest of ``node`` and ``parent`` rows.

    Uses pointer jumping: each iteration points a node at its target's target, doubling the distance covered.
    """
    ancestors = materialise(
        parents.select("node", col("parent").alias("root"), lit(1).alias("hops"))
    )
    while True:
        next_ancestors = ancestors.toDF("root", "next_root", "next_hops")
        joined = materialise(ancestors.join(next_ancestors, "root", "left"))
        if joined.filter(col("next_root").isNotNull()).isEmpty():
            return ancestors
        ancestors = joined.select(
            "node",
            coalesce("next_root", "root").alias("root"),
            (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
        )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each connected ``node`` with the lowest id in its ``component``, given edges between ``a`` and ``b``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. The number of edges never grows.
    """
    edges = links.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("neighbour")
    )
    edges = edges.filter(col("node") != col("neighbour"))
    edges = materialise(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    return edges.union(edges.select("neighbour", "neighbour").distinct()).toDF(
        "node", "component"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("neighbour"), col("node")).alias("lowest")
    )
    return join_group_summary(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest id among the node and its neighbours."""
    symmetric_edges = _with_min_neighbour(
        edges.union(edges.select("neighbour", "node"))
    )
    return (
        symmetric_edges.filter(col("neighbour") > col("node"))
        .select("neighbour", "lowest")
        .toDF("node", "neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest id among them."""
    new_edges = (
        _with_min_neighbour(edges)
        .select(explode(array("node", "neighbour")), "lowest")
        .toDF("node", "neighbour")
    )
    return new_edges.filter(col("node") != col("neighbour")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a lower id has no other edge."""
    endpoints = edges.select(
        posexplode(array("node", "neighbour")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.min("end").alias("end")
    )
    return degrees.filter((col("end") == 0) & (col("links") > 1)).isEmpty()
