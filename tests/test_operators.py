"""Tests that the skew-resistant join, ranking and graph operators match their standard equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc_nulls_first,
    desc_nulls_last,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from leaguetally.operators import joins
from leaguetally.operators.graphs import connected_components, find_roots
from leaguetally.operators.ranking import with_preceding_max, with_rank, with_row_number
from leaguetally.session import settings_unless_set
from tests.helpers import assert_same_rows, measure_shuffle


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half the rows have key 0 and some keys and scores are null."""
    return spark.range(20_000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, nullif(id % 41, 7)) AS key",
        "nullif(pmod(hash(id), 30), 3) / 4 AS score",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (99, "e")],
        "key bigint, label string",
    )
    assert_same_rows(
        joins.salted_join(skewed, lookup_df, ["key"], ["id"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_salting_spreads_only_hot_keys_across_partitions(skewed, uncoalesced):
    partitioned_df = joins.repartition_with_salt(skewed, ["key"], ["id"]).select(
        "key", spark_partition_id().alias("task")
    )
    partition_counts = dict(
        partitioned_df.groupBy("key").agg(count_distinct("task")).collect()
    )
    assert partition_counts.pop(0) >= 4
    assert set(partition_counts.values()) == {1}


def test_salting_spreads_duplicate_parquet_rows_across_partitions(
    spark, tmp_path, uncoalesced
):
    spark.range(10_000).selectExpr("0 AS key", "0 AS id").write.parquet(
        str(tmp_path / "copies")
    )
    partitioned_df = joins.repartition_with_salt(
        spark.read.parquet(str(tmp_path / "copies")).select("id", "key"),
        ["key"],
        ["id"],
    )
    assert partitioned_df.columns == ["key", "id"]
    assert partitioned_df.select(spark_partition_id()).distinct().count() >= 4


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10_000, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, skewed, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    lookup_df = spark.createDataFrame(
        [(1, "x" * 2_000), (0, None)], "key bigint, label string"
    )
    joined_df = joins.lookup_join(skewed, lookup_df, ["key"], ["id"])
    join_nodes = [
        line
        for line in joined_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
        if "Join" in line
    ]
    assert strategy in join_nodes[0]
    assert_same_rows(joined_df, skewed.join(lookup_df, "key"))


def test_group_summary_join_splits_skewed_partition(spark, skewed, uncoalesced):
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    input_df = skewed.repartition(4, "id")
    group_sizes_df = input_df.groupBy("key").count().hint("merge")
    with settings_unless_set(spark, skew_join_conf):
        joined_df = joins.join_group_summary(input_df, group_sizes_df, ["key"])
        assert_same_rows(
            joined_df.collect(),
            input_df.join(group_sizes_df, "key", "left").select(*joined_df.columns),
        )
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("words", [1, 2**19])
def test_likely_match_has_no_false_negatives_at_any_bitmap_size(
    spark, skewed, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    target_keys_df = spark.createDataFrame([(1,), (30,), (None,)], "key bigint")
    flagged_df = joins.with_likely_match(skewed, target_keys_df, ["key"], "likely")
    matched_keys = {
        row.key
        for row in flagged_df.filter("likely").select("key").distinct().collect()
    }
    assert {1, 30, None} <= matched_keys and len(matched_keys) < 12
    assert flagged_df.count() == 20_000


def test_filtering_by_many_leagues_does_not_shuffle_input(spark):
    input_df, leagues_df = (
        spark.range(0, 50_000, step).toDF("league_id") for step in (1, 25)
    )
    filtered_df = joins.filter_leagues(input_df, leagues_df)
    assert_same_rows(filtered_df, leagues_df)
    assert measure_shuffle(filtered_df) <= 2_000


def test_block_size_is_bounded(skewed):
    group_sizes_df = skewed.groupBy("key").count()
    block_sizes = (
        joins.split_into_blocks(skewed, group_sizes_df, "key", ["id"], 1_000)
        .groupBy("key", "block")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in block_sizes) == 20_000
    assert max(row["count"] for row in block_sizes) < 1_200


def test_rank_matches_window_rank(skewed):
    expected_rank = rank().over(
        Window.partitionBy("key").orderBy(desc_nulls_last("score"))
    )
    assert_same_rows(
        with_rank(skewed, ["key"], "score"), skewed.withColumn("rank", expected_rank)
    )


def test_row_number_and_preceding_max_match_window_functions_across_blocks(
    skewed, uncoalesced
):
    order_by = [desc_nulls_first("score"), "id"]
    window = Window.partitionBy("key").orderBy(*order_by)
    value = when(col("id") % 3 > 0, F.hash("id"))
    numbered_df = with_row_number(skewed, ["key"], order_by, "number")
    preceding_max_df = with_preceding_max(skewed, ["key"], order_by, value, "highest")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    assert_same_rows(
        numbered_df, skewed.withColumn("number", row_number().over(window))
    )
    assert_same_rows(
        preceding_max_df,
        skewed.withColumn("highest", F.max(value).over(preceding_window)),
    )


def test_find_roots_resolves_long_chains(spark):
    parents_df = spark.createDataFrame(
        [(node, node - 1) for node in range(1, 40)] + [(100, 200)],
        "node long, parent long",
    )
    assert_same_rows(
        find_roots(parents_df),
        [(node, 0, node) for node in range(1, 40)] + [(100, 200, 1)],
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(200, 300)),
        (7000, 7001),
        (7001, 7002),
        (7002, 7000),
    ]
    expected = [(node, 0) for node in path] + [(node, 200) for node in range(200, 301)]
    expected += [(node, 7000) for node in (7000, 7001, 7002)]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )
