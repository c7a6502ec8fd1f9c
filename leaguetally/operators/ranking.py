"""Skew-safe ranks and running aggregates that, unlike a plain window, never send a whole group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    greatest,
    lit,
    spark_partition_id,
)

from leaguetally.operators.joins import join_null_safe
from leaguetally.storage.scratch import materialise


def count_ties(df: DataFrame, *cols: str) -> DataFrame:
    """Group by the given columns and return each group's row count as ``ties``."""
    return df.groupBy(*cols).agg(count("*").alias("ties"))


def rank_from_counts(group_by: Sequence[str], *order_by: str) -> Column:
    """Compute the descending rank within each group from the output of `count_ties`, with nulls last.

    The counts may have a finer grain than ``group_by`` and ``order_by``; rows equal in those still share a rank.
    """
    running_window = Window.partitionBy(*group_by).orderBy(
        *map(desc_nulls_last, order_by)
    )
    peer_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    return F.sum("ties").over(running_window) - F.sum("ties").over(peer_window) + 1


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    output_col: str = "rank",
    placed_by: Sequence[str] = (),
) -> DataFrame:
    """Rank rows within their group, highest first. Ties share a rank and leave gaps: 4, 4, 4, 7.

    The window only processes each group's distinct values. Scores are sums of a few point
    values, so there are only a few hundred distinct scores regardless of the number of teams.

    See `join_null_safe` for ``placed_by``. Setting it preserves row order: each task hash-joins its rows
    to the ranks of just the values in its partition, without sorting.
    """
    keys = [
        *group_by,
        order_by,
        *(column for column in placed_by if column not in group_by),
    ]
    ranks = count_ties(df, *keys).select(
        *keys, rank_from_counts(group_by, order_by).cast("int").alias(output_col)
    )
    return join_null_safe(
        df, ranks.hint("shuffle_hash") if placed_by else ranks, keys, "left", placed_by
    )


def sort_into_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition and sort rows, adding the partition id as ``_block``. The running aggregates reuse these blocks.

    The result is materialised because range boundaries are sampled, and all consumers must see the same ones.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialise(sorted_df.withColumn("_block", spark_partition_id()))


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    size: Column | int = 1,
) -> DataFrame:
    """Number each group's rows from 1. ``order_by`` must be unique within a group.

    Each row advances the counter by ``size``. Using ``ties`` from `count_ties` as the size produces ranks,
    and scales to any number of distinct values per group.
    """
    running = _with_preceding_aggregate(df, group_by, order_by, lit(size), F.sum)
    row_number = coalesce("_in_block", lit(0)) + coalesce("_before_block", lit(0)) + 1
    return running.select(*df.columns, row_number.alias(output_col))


def with_preceding_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows, or null if there is none."""
    running = _with_preceding_aggregate(df, group_by, order_by, value, F.max)
    return running.select(
        *df.columns, greatest("_in_block", "_before_block").alias(output_col)
    )


def first_per_group(
    df: DataFrame, group_by: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return each group's first row. Spark also applies the limit before the shuffle, so hot keys are safe."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def _with_preceding_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate over preceding rows in two parts: within the current block and across all earlier blocks."""
    blocks = (
        df if "_block" in df.columns else sort_into_blocks(df, *group_by, *order_by)
    )
    block_keys = [*group_by, "_block"]
    prior_blocks = (
        Window.partitionBy(*group_by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_rows = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocks.groupBy(*block_keys)
        .agg(agg_func(value).alias("_of_block"))
        .select(
            *block_keys,
            agg_func(col("_of_block")).over(prior_blocks).alias("_before_block")
        )
    )
    return join_null_safe(
        blocks.withColumn("_in_block", agg_func(value).over(prior_rows)),
        offsets,
        block_keys,
        "left",
    )
