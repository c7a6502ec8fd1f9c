"""Detect duplicate and near-duplicate entries, whether resubmitted or copied from another entrant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    struct,
)

from leaguetally.operators.graphs import connected_components
from leaguetally.operators.joins import join_group_summary, salted_join
from leaguetally.operators.near_copies import NearCopies, find_near_copies
from leaguetally.sources.hosted import read_submissions
from leaguetally.storage.scratch import materialise


def list_copy_pairs(near_copies: NearCopies) -> DataFrame:
    """Return each pair of near-duplicate submissions once.

    Comparison runs on answer patterns, which are expanded to submissions only in the final step. The
    output is inherently quadratic in group size; `assign_copy_groups` gives a linear-size representation.
    """
    self_edges = near_copies.patterns.filter(col("copies") > 1).select(
        "pattern", "pattern", "filled"
    )
    edges = materialise(near_copies.all_links().union(self_edges))
    linked_patterns = edges.select(explode(array("a", "b")).alias("pattern")).distinct()
    members = join_group_summary(
        near_copies.members(), linked_patterns, ["pattern"], "left_semi"
    )
    members = materialise(
        members.select("pattern", "submission_id", "team", "league_id")
    )
    left, right = (
        members.toDF(side, f"id_{side}", f"team_{side}", "league_id") for side in "ab"
    )
    pairs = salted_join(
        materialise(left.join(edges, "a")), right.drop("league_id"), ["b"], ["id_a"]
    )
    return pairs.filter((col("a") != col("b")) | (col("id_a") < col("id_b"))).select(
        "league_id",
        least("id_a", "id_b").alias("submission_a"),
        greatest("id_a", "id_b").alias("submission_b"),
        "agreeing",
        coalesce(col("team_a") == col("team_b"), lit(False)).alias("same_team"),
    )


def assign_copy_groups(near_copies: NearCopies) -> DataFrame:
    """Assign each submission that has a near-duplicate to its connected component (ring)."""
    components = connected_components(materialise(near_copies.spanning_links())).toDF(
        "pattern", "component"
    )
    members = materialise(
        near_copies.members()
        .join(components, "pattern", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .withColumn("ring_id", coalesce("component", "pattern"))
    )
    ring_stats = members.groupBy("ring_id").agg(
        count("*").alias("ring_size"),
        count_distinct("team").alias("ring_teams"),
        F.min(struct("received_at", "submission_id"))["submission_id"].alias(
            "first_id"
        ),
    )
    is_first = (col("submission_id") == col("first_id")).alias("is_first")
    members_with_stats = join_group_summary(members, ring_stats, ["ring_id"])
    return members_with_stats.select(
        "submission_id", "league_id", "ring_id", "ring_size", "ring_teams", is_first
    )


def copied_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of entries in a league that match on at least 47 of the 49 answers."""
    return list_copy_pairs(find_near_copies(read_submissions(spark, data_dir)))


def copy_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate entries into connected components and flag the earliest entry in each."""
    return assign_copy_groups(find_near_copies(read_submissions(spark, data_dir)))
