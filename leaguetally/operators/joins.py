"""Joins that handle data skew when one league holds a large share of all rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    to_json,
    xxhash64,
)

SHARD = "shard"
ROWS_PER_SHARD = 250
MAX_HOT_KEYS = 10_000
MAX_LISTED_LEAGUES = 1_000
BROADCAST_BYTES = 64 * 1024 * 1024
MIN_SPLIT_BYTES = 4 * 1024 * 1024
STORED_BYTES_PER_TASK = 4 * 1024 * 1024
STORED_BYTES_PER_BUCKET = 1024 * 1024
MAX_TASKS = 100_000
# Above this many partitions, Spark by default buffers and sorts all of a task's shuffle output.
MAX_STREAMED_PARTITIONS = 200
FILTER_WORDS = 2**19
LONG_ROWS_PER_SHARD = 25_000
LONG_ROWS_PER_TASK = 500_000
TEAMS_PER_SHARD = 5_000


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    placed_by: Sequence[str] = (),
) -> DataFrame:
    """Perform a null-safe equi-join. The join keys appear once in the result.

    ``placed_by`` names non-null keys by which ``left`` is already split into `capped_task_count` partitions.
    With `BUCKETED_JOIN_SETTINGS` that partitioning is reused, and only ``right`` is shuffled.
    """
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias))
        for name, alias in right_aliases.items()
        if name not in placed_by
    ]
    if placed_by:
        conditions += [col(name) == col(right_aliases[name]) for name in placed_by]
        right = right.repartition(capped_task_count(left), *placed_by)
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def join_group_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with their group aggregates in a way that lets Spark split skewed groups.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle and no
    later step relies on its partitioning. A summary grouped by the join keys, or a grouping after
    the join, would prevent that. Null-safe keys are partitioned as expressions, which no other step shares.
    """
    return join_null_safe(rows, summary.dropna(subset=list(on)), on, how)


def salted_join(
    large: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    deal: Callable[..., DataFrame] | None = None,
    keep_shard: bool = False,
) -> DataFrame:
    """Perform an inner, left or semi join that distributes each hot key of ``large`` over many tasks.

    A hot key's rows are sharded by a hash of ``salt_by``, and only that key's ``small`` rows are
    replicated to every shard. Hashing, unlike a random salt, sends a row to the same shard when
    a task is retried. If given, ``deal`` repartitions ``large`` by the named columns, replacing the
    join's own shuffle. With ``keep_shard`` the result retains the ``shard`` column, so grouping by
    it and the join keys needs no further shuffle.
    """
    if how != "left":
        # Spark adds this filter to the joined side anyway. Applying it to the hot key count too lets
        # both branches reuse a shuffle that produces ``large``.
        large = large.filter(" AND ".join(f"{name} IS NOT NULL" for name in on))
    hot_keys = _find_hot_keys(large, on)
    sharded = _with_shard(large, hot_keys, on, salt_by)
    partitioned = deal(sharded, *on, SHARD) if deal else sharded
    joined = partitioned.join(
        _replicate_per_shard(small, hot_keys, on).hint("merge"), [*on, SHARD], how
    )
    return joined if keep_shard else joined.drop(SHARD)


def join_by_league(
    large: DataFrame,
    small: DataFrame,
    extra_key: str,
    record_key: str,
    deal: Callable[..., DataFrame],
) -> DataFrame:
    """Inner join on the league and ``extra_key``, keeping rows with the same ``record_key`` in one task.

    Both sides are partitioned by league into tasks of bounded size, with large leagues sharded. They are
    shuffled only once if the session lets a join reuse a partitioning on a subset of its keys. ``deal``
    repartitions ``large``, given a partition count and column names.
    """
    league_key = ["league_id"]
    hot_keys = _find_hot_keys(large, league_key, LONG_ROWS_PER_SHARD)
    num_partitions = max(
        task_count(large), math.ceil(large.count() / LONG_ROWS_PER_TASK)
    )
    sharded = (
        large.join(hot_keys, league_key, "left")
        .withColumn(SHARD, pmod(F.hash(record_key), _shards()))
        .drop("_shards")
    )
    left = deal(sharded, num_partitions, *league_key, SHARD)
    right = _replicate_per_shard(small, hot_keys, league_key).repartition(
        num_partitions, *league_key, SHARD
    )
    return left.join(right.hint("merge"), [*league_key, SHARD, extra_key]).drop(SHARD)


def lookup_join(
    large: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast ``small`` to avoid shuffling ``large`` if its measured size allows; otherwise use `salted_join`."""
    if fits_broadcast(small):
        return large.join(broadcast(small), list(on), how)
    return salted_join(large, small, on, salt_by, how)


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure whether the rows fit a broadcast. Spark estimates from file size, a byte per row for an answer key."""
    fixed_bytes = lit(16 * (len(rows.columns) + 1)).cast("bigint")
    variable_columns = [
        col(name) for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    variable_columns += [
        to_json(name)
        for name, dtype in rows.dtypes
        if dtype.startswith(("array", "map", "struct"))
    ]
    row_bytes = sum(
        (coalesce(octet_length(column), lit(0)) for column in variable_columns),
        fixed_bytes,
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size fits. Spark would detect this only after shuffling both sides."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def with_likely_match(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Flag all rows whose keys appear in ``lookup``, without shuffling them. False positives are possible.

    Matching is null-safe, and key types must be the same on both sides. The key hashes are broadcast as a
    bitmap of bounded size (a Bloom filter), so more keys only raise the false positive rate.
    """
    word_index = pmod(shiftright(xxhash64(*on), 6), lit(FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(xxhash64(*on), lit(64)).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return rows.join(broadcast(bitmap), word_index == col("_word"), "left").select(
        *rows.columns, is_set.alias(name)
    )


def filter_likely_matches(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the rows flagged by `with_likely_match`. Use before an exact join to avoid shuffling most non-matches."""
    return (
        with_likely_match(rows, lookup, on, "_likely").filter("_likely").drop("_likely")
    )


def filter_leagues(rows: DataFrame, leagues: DataFrame) -> DataFrame:
    """Keep the rows of the given leagues, using predicate pushdown for a few leagues and a semi join for many."""
    distinct_leagues = leagues.select("league_id").distinct()
    league_ids = [
        row.league_id for row in distinct_leagues.take(MAX_LISTED_LEAGUES + 1)
    ]
    if len(league_ids) > MAX_LISTED_LEAGUES:
        return join_group_summary(
            rows, broadcast_if_small(distinct_leagues), ["league_id"], "left_semi"
        )
    return rows.filter(col("league_id").isin(league_ids))


def with_shard(rows: DataFrame, by: Sequence[str], salt_by: Sequence[str]) -> DataFrame:
    """Add a ``shard`` column that splits each hot key's rows and is 0 for all other keys."""
    return _with_shard(rows, _find_hot_keys(rows, by), by, salt_by)


def with_team_shard(teams: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``shard`` column that splits leagues with many ``entries``, keeping each team's rows in one shard."""
    league_key = ["league_id"]
    with_shard_counts = teams.join(
        _find_hot_keys(entries, league_key, TEAMS_PER_SHARD), league_key, "left"
    )
    # If the shard were nullable, a join on it would filter only one side, preventing shuffle reuse.
    shard = coalesce(pmod(F.hash("team", "pay_type"), "_shards"), lit(0))
    return with_shard_counts.withColumn(SHARD, shard).drop("_shards")


def repartition_with_salt(
    rows: DataFrame,
    by: Sequence[str],
    salt_by: Sequence[str],
    deal: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Repartition by key, splitting hot keys into several shards.

    Done before an explode, this lets the partial aggregate after it collapse the many small rows
    instead of shuffling them. If given, ``deal`` performs the repartition.
    """
    sharded = with_shard(rows, by, salt_by)
    return (
        deal(sharded, *by, SHARD) if deal else sharded.repartition(*by, SHARD)
    ).drop(SHARD)


def split_into_blocks(
    rows: DataFrame,
    key_counts: DataFrame,
    by: str,
    salt_by: Sequence[str],
    rows_per_block: int,
) -> DataFrame:
    """Split each key's rows into ``blocks`` groups of about ``rows_per_block``, numbered by ``block``.

    ``key_counts`` holds a ``count`` per key. Each block is small enough to process in memory with NumPy.
    """
    large_keys = key_counts.filter(col("count") > rows_per_block)
    block_counts = large_keys.select(
        by, ceil(col("count") / rows_per_block).cast("int").alias("blocks")
    )
    with_block_counts = lookup_join(rows, block_counts, [by], salt_by, "left").fillna(
        1, ["blocks"]
    )
    return with_block_counts.withColumn(
        "block", pmod(xxhash64(*salt_by), "blocks").cast("int")
    )


def repartition_across_cores(rows: DataFrame, *by: Column | str) -> DataFrame:
    """Repartition across all cores before compute-heavy work, regardless of the number of input files."""
    return rows.repartition(task_count(rows), *by)


def spread_by_size(rows: DataFrame, *by: str, min_tasks: int = 1) -> DataFrame:
    """Repartition across all cores, adding partitions as the source table grows to keep their size bounded.

    Spark sizes tasks by compressed bytes, which is a poor estimate of the memory that answers use.
    """
    num_partitions = task_count_by_size(rows, STORED_BYTES_PER_TASK) or task_count(rows)
    return rows.repartition(
        max(
            num_partitions, min_tasks, rows.sparkSession.sparkContext.defaultParallelism
        ),
        *by,
    )


def in_buckets(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition to `bucket_count`, capped at `MAX_STREAMED_PARTITIONS`, if that exceeds `task_count`."""
    num_buckets = min(bucket_count(rows), MAX_STREAMED_PARTITIONS)
    return (
        rows.repartition(num_buckets, *by) if num_buckets > task_count(rows) else rows
    )


def repartition_if_small(table: DataFrame, *by: str) -> DataFrame:
    """Repartition a table only if its files are too small for Spark to give every core an input split."""
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    stored_bytes = table._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return (
        table.repartition(num_cores, *by)
        if stored_bytes < num_cores * MIN_SPLIT_BYTES
        else table
    )


def task_count(rows: DataFrame) -> int:
    """Return the number of partitions that `repartition_across_cores` creates."""
    return max(
        _shuffle_partitions(rows), rows.sparkSession.sparkContext.defaultParallelism
    )


def task_count_by_size(rows: DataFrame, bytes_per_task: int) -> int:
    """Return the task count for the largest stored source of ``rows`` at ``bytes_per_task``, or 0 if there is none."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    sizes = (
        source.stats().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return min(math.ceil(max(sizes, default=0) / bytes_per_task), MAX_TASKS)


def bucket_count(rows: DataFrame) -> int:
    """Return a bucket count, at least `task_count`, that lets a task hold its entries at one row per answer."""
    return max(task_count(rows), task_count_by_size(rows, STORED_BYTES_PER_BUCKET))


def capped_task_count(rows: DataFrame) -> int:
    """Return `bucket_count` capped at `MAX_STREAMED_PARTITIONS`, unless `task_count` or the task size limit needs more."""
    capped_buckets = min(bucket_count(rows), MAX_STREAMED_PARTITIONS)
    return max(
        task_count(rows),
        capped_buckets,
        task_count_by_size(rows, STORED_BYTES_PER_TASK),
    )


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_shard: int | None = None
) -> DataFrame:
    """Return the most frequent keys and their shard counts.

    The limit bounds the broadcast size without dropping rows: a key beyond it holds under a
    ten-thousandth of all rows and is joined without salting.
    """
    rows_per_shard = rows_per_shard or ROWS_PER_SHARD
    num_shards = least(
        ceil(col("count") / rows_per_shard), lit(8 * _shuffle_partitions(rows))
    )
    key_counts = rows.groupBy(*keys).count().filter(col("count") > rows_per_shard)
    hot_keys = key_counts.orderBy(desc("count"), *keys).limit(MAX_HOT_KEYS)
    return broadcast(hot_keys.select(*keys, num_shards.cast("int").alias("_shards")))


def _shards() -> Column:
    return coalesce("_shards", lit(1))


def _replicate_per_shard(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    shard = explode(sequence(lit(0), _shards() - 1))
    return (
        rows.join(hot_keys, list(keys), "left").withColumn(SHARD, shard).drop("_shards")
    )


def _with_shard(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    salted = rows.withColumn(SHARD, F.hash(*salt_by, *_file_row_index(rows)))
    return (
        salted.join(hot_keys, list(keys), "left")
        .withColumn(SHARD, pmod(SHARD, _shards()))
        .drop("_shards")
    )


def _file_row_index(rows: DataFrame) -> list[Column]:
    """Return the row index column for rows read directly from Parquet. It distinguishes even exact duplicates."""
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return []
    return (
        [metadata["row_index"]]
        if "row_index" in rows.select(metadata).schema[0].dataType.names
        else []
    )
