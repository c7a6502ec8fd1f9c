"""Find entries within a league that differ in at most two answers, without an all-pairs comparison.

1. Identical entries are deduplicated into one *pattern*, identified by its minimum submission id.
2. The questions are split into five bands. Two differences affect at most two bands, so near copies
   match on the other three and share at least one of ten *buckets*.
3. Patterns in a small bucket are compared pairwise. An oversized bucket is split into *cliques*
   instead, one per pair of excluded questions, in which all members are near copies of each other.

There is no capping or sampling: every near copy is found and verified against the actual answers.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    size,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from leaguetally.form import QUESTIONS
from leaguetally.operators.joins import (
    join_group_summary,
    lookup_join,
    salted_join,
    repartition_across_cores,
)
from leaguetally.operators.reshape import trimmed_answers
from leaguetally.storage.scratch import materialise

MAX_DIFFERENCES = 2
BANDS = 5
BAND_PAIRS = list(itertools.combinations(range(BANDS), MAX_DIFFERENCES))
CROWDED_BUCKET_THRESHOLD = 32

SUBMISSION_COLUMNS = ["league_id", "submission_id", "received_at"]


@dataclass(frozen=True)
class NearCopies:
    """The result of `find_near_copies`, used to derive near-copy pairs or groups."""

    entries: DataFrame
    patterns: DataFrame
    candidates: DataFrame
    cliques: DataFrame | None

    def members(self) -> DataFrame:
        """Return each submission with its ``pattern`` and that pattern's number of ``copies``."""
        lookup = self.patterns.select("digest", "pattern", "copies").hint("merge")
        return (
            self.entries.select(*SUBMISSION_COLUMNS, "team", "digest")
            .join(lookup, "digest")
            .drop("digest")
        )

    def all_links(self) -> DataFrame:
        """Return all near-copy pattern pairs ``a < b``, with the number of matching answers in ``agreeing``."""
        if self.cliques is None:
            return self._checked(self.candidates)
        left, right = (
            self.cliques.select("clique", col("pattern").alias(side)) for side in "ab"
        )
        pairs = salted_join(left, right, ["clique"], ["a"]).filter(col("a") < col("b"))
        return self._checked(self.candidates.union(pairs.select("a", "b")))

    def spanning_links(self) -> DataFrame:
        """Return a subset of `all_links` with the same connected components, using one link per clique member."""
        if self.cliques is None:
            return self._checked(self.candidates)
        star_edges = self.cliques.filter(col("lowest") < col("pattern")).select(
            "lowest", "pattern"
        )
        return self._checked(self.candidates.union(star_edges))

    def _checked(self, pairs: DataFrame) -> DataFrame:
        pairs = materialise(pairs.distinct())
        candidate_ids = pairs.select(explode(array("a", "b")).alias("submission_id"))
        answers = self.entries.select("submission_id", "answers")
        answers = lookup_join(
            answers, candidate_ids, ["submission_id"], ["submission_id"], "left_semi"
        )
        for side in "ab":
            pairs = pairs.join(
                answers.toDF(side, f"answers_{side}").hint("merge"), side
            )
        matches = zip_with("answers_a", "answers_b", lambda a, b: (a == b) & (a != ""))
        match_count = size(F.filter(matches, lambda is_match: is_match))
        pair_counts = pairs.select("a", "b", match_count.alias("agreeing"))
        return pair_counts.filter(col("agreeing") >= len(QUESTIONS) - MAX_DIFFERENCES)


def find_near_copies(
    submissions: DataFrame, max_bucket_size: int = CROWDED_BUCKET_THRESHOLD
) -> NearCopies:
    """Group the submissions into patterns, and the patterns into buckets and cliques.

    Blank answers never match, so entries with more than two blanks are excluded.
    """
    hashes = transform(
        "answers",
        lambda answer, position: when(answer != "", xxhash64(position, answer)),
    )
    # A band's hash is the XOR of its answer hashes, so it is null if any of those answers is blank.
    band_exprs = (
        " ^ ".join(f"cells[{position}]" for position in QUESTIONS[band::BANDS])
        for band in range(BANDS)
    )
    signature_cols = {
        "digest": array(
            *(xxhash64(lit(seed), "league_id", "cells") for seed in range(2))
        ),
        "bands": array(*map(expr, band_exprs)),
        "filled": size(array_compact("cells")),
    }
    deduped = submissions.select(
        *SUBMISSION_COLUMNS,
        trim("team").alias("team"),
        trimmed_answers().alias("answers"),
    ).distinct()
    entries = materialise(
        deduped.withColumn("cells", hashes).withColumns(signature_cols)
    )
    entries = entries.filter(col("filled") >= len(QUESTIONS) - MAX_DIFFERENCES)
    patterns = materialise(
        entries.groupBy("league_id", *signature_cols).agg(
            F.min("submission_id").alias("pattern"), count("*").alias("copies")
        )
    )

    buckets = materialise(_drop_singletons(_assign_buckets(patterns), "bucket"))
    small = buckets.filter(col("size") <= max_bucket_size)
    oversized = buckets.filter(col("size") > max_bucket_size)
    left, right = (small.select("bucket", col("pattern").alias(side)) for side in "ab")
    candidates = left.join(right, "bucket").filter(col("a") < col("b")).select("a", "b")
    cliques = (
        None
        if oversized.isEmpty()
        else materialise(
            _drop_singletons(_assign_cliques(oversized, entries), "clique")
        )
    )
    return NearCopies(entries, patterns, candidates, cliques)


def _drop_singletons(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key occurs only once, and add each group's ``size`` and ``lowest`` pattern."""
    groups = df.groupBy(key).agg(
        count("*").alias("size"), F.min("pattern").alias("lowest")
    )
    return join_group_summary(
        df, groups.filter(col("size") > 1).hint("shuffle_hash"), [key], "inner"
    )


def _assign_buckets(patterns: DataFrame) -> DataFrame:
    """Assign each pattern a ``bucket`` for every excluded ``band_pair`` that covers all its blank answers."""
    hash_exprs = (
        " ^ ".join(f"bands[{band}]" for band in range(BANDS) if band not in pair)
        for pair in BAND_PAIRS
    )
    partial_hashes = patterns.select(
        "league_id",
        "pattern",
        posexplode(array(*map(expr, hash_exprs))).alias("band_pair", "rest"),
    )
    return partial_hashes.dropna().select(
        "pattern", "band_pair", xxhash64("league_id", "rest").alias("bucket")
    )


def _question_pairs() -> Column:
    """Return the question pairs assigned to each band pair. Every question pair is assigned exactly once."""
    assignments = {pair: [] for pair in BAND_PAIRS}
    for first, second in itertools.combinations(QUESTIONS, 2):
        band_a, band_b = first % BANDS, second % BANDS
        assignments[
            tuple(
                sorted((band_a, band_b if band_b != band_a else (band_a + 1) % BANDS))
            )
        ].append([first, second])
    return from_json(lit(str(list(assignments.values()))), "array<array<array<int>>>")


def _assign_cliques(buckets: DataFrame, entries: DataFrame) -> DataFrame:
    """Assign each pattern a ``clique`` for every question pair that belongs to its oversized buckets.

    An entry's hash is the XOR of its non-blank answer hashes, so excluding two answers takes just two XORs.
    """
    band_pairs = buckets.groupBy("pattern").agg(
        collect_list("band_pair").alias("band_pairs")
    )
    hashes = entries.select(
        col("submission_id").alias("pattern"), "league_id", "filled", "cells"
    )
    full_hash = aggregate(
        array_compact("cells"), lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    exploded = (
        repartition_across_cores(
            band_pairs.join(hashes.hint("merge"), "pattern").withColumn(
                "whole", full_hash
            ),
            "pattern",
        )
        .withColumn("band_pair", explode("band_pairs"))
        .withColumn("left_out", explode(get(_question_pairs(), "band_pair")))
    )
    first, second = (get("cells", col("left_out")[index]) for index in (0, 1))
    partial_hash = (
        col("whole")
        .bitwiseXOR(coalesce(first, lit(0)))
        .bitwiseXOR(coalesce(second, lit(0)))
    )
    covers_blanks = col("filled") + first.isNull().cast("int") + second.isNull().cast(
        "int"
    ) == len(QUESTIONS)
    return exploded.filter(covers_blanks).select(
        "pattern", xxhash64("league_id", partial_hash).alias("clique")
    )
