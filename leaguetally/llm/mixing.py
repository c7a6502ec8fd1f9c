"""Mix sources to target weights, using subset sums to fill each source's budget with whole documents.

Each source is repeated for as many full epochs as its target allows. For the remainder, documents are counted
by exact length, `knapsack.fit_budget` sets a quota per length, and seeded sampling selects the documents.
Only the counts are gathered into a single task, so large sources and large groups of duplicates cause no skew.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    get,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from leaguetally.llm.corpus import join_with_size_check
from leaguetally.llm.knapsack import fit_budget
from leaguetally.operators.joins import join_null_safe
from leaguetally.operators.ranking import with_row_number
from leaguetally.storage.scratch import materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WEIGHT_CYCLE = (3, 1, 2)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` over the sources in code point order, nulls last."""
    sources = with_row_number(
        materialise(docs.select("source").distinct()),
        [],
        [asc_nulls_last("source")],
        "place",
    )
    weight = get(
        lit([float(weight) for weight in cycle]),
        ((col("place") - 1) % len(cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``draw`` and planned ``copies``.

    The budget is ``budget_share`` times the corpus size, split across sources by ``weights``. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed. ``size`` is a document's
    token count and defaults to its word count. A null size counts as 0, a null source forms its own group,
    and a source with no weight gets no budget. Duplicate rows count as separate documents. The plan is
    deterministic for a given seed, regardless of partitioning.
    """
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    doc_sizes = materialise(
        docs.select(
            "doc_id",
            "source",
            coalesce(size, lit(0)).cast("long").alias("size"),
            _sampling_hash(seed),
        )
    )
    size_counts = materialise(doc_sizes.groupBy("source", "size").count())
    sources = size_counts.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_sources = materialise(
        join_null_safe(sources, source_weights, ["source"], "left").fillna(
            0, ["weight"]
        )
    )
    quotas = _compute_quotas(
        join_null_safe(
            size_counts,
            _compute_source_targets(weighted_sources, budget_share, max_epochs),
            ["source"],
        ),
        seed,
    )

    ranked_docs = with_row_number(
        doc_sizes, ["source", "size"], ["draw", "doc_id"], "place"
    )
    copies = col("epochs") + (col("place") <= col("quota")).cast("long")
    plan = join_null_safe(ranked_docs, quotas, ["source", "size"])
    return plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "draw",
        copies.alias("copies"),
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat each document as many times as `plan_mix` specifies, numbering the copies from 1 in ``epoch``.

    Rows with the same id, source and text have their copy counts summed. Any existing ``epoch`` column is replaced.
    """
    plan = plan_mix(docs, weights, budget_share, max_epochs, seed=seed)
    join_keys = ["doc_id", "draw"]
    copy_counts = materialise(
        plan.groupBy(join_keys).agg(
            F.sum("copies").alias("copies"), count("*").alias("rows")
        )
    )
    keyed_docs = docs.select("doc_id", _sampling_hash(seed), struct("*").alias("row"))
    if not copy_counts.filter(col("rows") > 1).isEmpty():
        keyed_docs = keyed_docs.dropDuplicates(join_keys)
    selected = join_with_size_check(
        keyed_docs, copy_counts.filter(col("copies") > 0).drop("rows"), join_keys
    )
    repeated = selected.select(
        "row", explode(sequence(lit(1), "copies")).alias("epoch")
    )
    return repeated.select(
        col("row").withField("epoch", col("epoch")).alias("row")
    ).select("row.*")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", isnull("source"), "text").alias(
        "draw"
    )


def _compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise tokens per unit weight until uncapped sources use the remaining budget."""
    max_tokens = col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = max_tokens <= tokens_per_weight * col("weight")
        remaining_budget, uncapped_weight = sources.agg(
            budget_share * F.sum("source_size")
            - F.sum(when(is_capped, max_tokens).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= tokens_per_weight
        ):
            return sources.select(
                "source",
                "source_size",
                least(max_tokens, tokens_per_weight * col("weight")).alias("target"),
            )
        tokens_per_weight = remaining_budget / uncapped_weight


def _compute_quotas(size_counts: DataFrame, seed: int) -> DataFrame:
    """Add each source's number of full ``epochs`` and, per size, the ``quota`` of documents that get an extra copy."""

    def compute_source_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        sizes = table["size"].to_numpy()
        counts = table["count"].to_numpy()
        epochs, remainder = divmod(
            round(table["target"][0].as_py()), max(table["source_size"][0].as_py(), 1)
        )
        quotas = np.zeros_like(counts)
        quotas[sizes > 0] = fit_budget(
            sizes[sizes > 0], counts[sizes > 0], remainder, seed
        )
        return table.append_column(
            "epochs", pa.repeat(epochs, len(table))
        ).append_column("quota", pa.array(quotas))

    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in size_counts.dtypes),
            "epochs long",
            "quota long",
        ]
    )
    return size_counts.groupBy("source").applyInArrow(compute_source_quotas, schema)
