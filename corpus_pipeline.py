"""Build a training mix: language and toxicity filtering, near-deduplication, decontamination and source mixing.

Each stage consumes the previous stage's output. All stages except the last only filter rows and preserve
the input schema. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from leaguetally.llm.corpus import held_out, read_corpus
from leaguetally.llm.decontamination import drop_contaminated
from leaguetally.llm.jaccard import drop_near_duplicates
from leaguetally.llm.language import fit_language_model, keep_known_languages
from leaguetally.llm.lexicon import fit_lexicon
from leaguetally.llm.mixing import assign_cyclic_weights, mix_documents
from leaguetally.llm.toxicity import drop_toxic
from leaguetally.sources.tables import read_table
from leaguetally.storage.parquet import save_table
from leaguetally.storage.scratch import new_scratch_path


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language learned from the labelled rows.

    Rows are classified by text only, so a null ``lang`` or a duplicate row does not affect the result.
    """
    return keep_known_languages(docs, fit_language_model(docs.filter(~held_out())))


def toxicity_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon fitted on ``labels``. Null and empty texts are kept."""
    return drop_toxic(
        docs, fit_lexicon(docs, read_table(spark, sf_dir, "labels").filter(~held_out()))
    )


def near_duplicate_stage(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold 0.8 over five-word shingles).

    Documents with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontamination_stage(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full.

    Null and empty texts are kept. Rows that share an id are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning one row per copy, numbered by ``epoch``.

    The word budget is 1.5 times the input word count. Null sources form their own group, and null texts
    count as zero words.
    """
    return mix_documents(docs, assign_cyclic_weights(docs))


STAGES = [
    ("language_id", language_stage),
    ("toxicity", toxicity_stage),
    ("near_duplicates", near_duplicate_stage),
    ("decontamination", decontamination_stage),
    ("mixing", mixing_stage),
]


def run(spark: SparkSession, sf_dir: str, storage: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet under ``storage`` and reading it back."""
    output_dir = storage or new_scratch_path(spark)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
