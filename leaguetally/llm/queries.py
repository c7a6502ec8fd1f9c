"""Queries that run each corpus operator on its full table with production settings, given ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, get, sha2, size, sort_array

from leaguetally.llm.corpus import held_out, read_corpus
from leaguetally.llm.decontamination import measure_contamination
from leaguetally.llm.inner_products import quantised, top_inner_products
from leaguetally.llm.jaccard import find_jaccard_components
from leaguetally.llm.language import fit_language_model, predict_language
from leaguetally.llm.lexicon import fit_lexicon
from leaguetally.llm.licences import scan_licences
from leaguetally.llm.mixing import assign_cyclic_weights, plan_mix
from leaguetally.llm.token_files import count_tokens, load_vocabulary, write_token_files
from leaguetally.llm.toxicity import THRESHOLD, score_toxicity
from leaguetally.llm.url_filter import (
    ALLOW,
    BLOCK,
    build_host_word_rules,
    apply_url_rules,
    build_site_rules,
)
from leaguetally.llm.warc_reader import build_page_inventory, read_warc
from leaguetally.llm.warc_writer import write_warc
from leaguetally.sources.tables import read_table
from leaguetally.storage.scratch import new_scratch_path

SITE_VERDICTS = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
# Hostname keywords that indicate advertising, gambling, adult and spam sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the 80% training split."""
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out())
    )
    prediction = predict_language(col("text"), model).alias("verdict")
    predictions_df = read_corpus(spark, data_dir).select("doc_id", prediction)
    return predictions_df.select("doc_id", held_out().alias("held_out"), "verdict.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the training split of the labels."""
    docs_df = read_corpus(spark, data_dir)
    lexicon = fit_lexicon(
        docs_df, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    score = score_toxicity(col("text"), lexicon)["score"]
    scored_df = docs_df.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def archived_pages(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, with duplicates as revisit records, and read back a page inventory."""
    output_dir = storage or new_scratch_path(spark)
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return build_page_inventory(read_warc(spark, output_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using a Jaccard threshold of 0.9 on three-word shingles."""
    return find_jaccard_components(read_corpus(spark, data_dir), width=3, threshold=0.9)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site rule, falling back to hostname keywords."""
    rules = [
        *build_site_rules(SITE_VERDICTS),
        *build_host_word_rules(BLOCKED_HOST_WORDS),
    ]
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url", "pattern")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with a benchmark item, and hash the matched item ids."""
    contamination_df = measure_contamination(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Export the corpus as flat token files for training and count each document's tokens from those files."""
    output_dir = storage or new_scratch_path(spark)
    vocabulary = load_vocabulary(vocabulary_path)
    manifest_df = write_token_files(
        read_corpus(spark, data_dir), output_dir, vocabulary
    )
    counts_df = count_tokens(
        spark, output_dir, vocabulary.separator, vocabulary.token_bytes
    )
    return manifest_df.join(counts_df, ["path", "ordinal"], "left").select(
        "doc_id", "n_tokens"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence (null if none) and all licences detected in it."""
    licences_df = scan_licences(read_corpus(spark, data_dir))
    best_match = get("licences", 0)
    return licences_df.select(
        "doc_id",
        best_match["licence"].alias("licence"),
        best_match["dice"].alias("dice"),
        concat_ws(",", sort_array("licences.licence")).alias("all_licences"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantised inner product, excluding itself."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised(col("embedding")).alias("vector")
    )
    return top_inner_products(
        vectors_df.filter(col("vec_id") % 20 == 0), vectors_df, k=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the corpus size, with cyclic source weights 3, 1, 2 and at most two repetitions."""
    plan_df = plan_mix(
        read_corpus(spark, data_dir),
        assign_cyclic_weights(read_table(spark, data_dir, "documents")),
    )
    sampled_size = col("size") * col("copies")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size.alias("taken"),
        "source",
        "copies",
    )
