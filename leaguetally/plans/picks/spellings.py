"""Map misspelt free-text statements to their canonical spelling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    left,
    length,
    lit,
    sequence,
    sqrt,
    substr,
    xxhash64,
)

from leaguetally.operators.graphs import find_roots
from leaguetally.operators.joins import repartition_across_cores
from leaguetally.operators.picks import extract_statements
from leaguetally.operators.ranking import with_row_number
from leaguetally.sources.hosted import read_submissions
from leaguetally.storage.scratch import materialise


def build_typo_join_keys(spellings: DataFrame) -> DataFrame:
    """Build join keys that two distinct statements share if and only if their edit distance is 1.

    A key hashes the text ``before`` and ``after`` one position, which is either a character or the gap
    between two. A substitution matches two characters; a deletion matches a character with a gap.

    Rehashing the prefix and suffix at every position would take quadratic time on long text. Positions
    are therefore grouped into chunks of about sqrt(length), and the text outside a chunk is hashed
    once for all of its positions.
    """
    text = col("statement")
    skip_length = col("cut")
    num_positions = col("places")
    chunk_start = col("start")
    chunk_size = col("span")
    offset = col("place")
    chunks = (
        spellings.withColumn("cut", explode(lit([1, 0])))
        .withColumn("places", length(text) + 1 - skip_length)
        .withColumn("span", ceil(sqrt(num_positions)).cast("int"))
        .withColumn("start", explode(sequence(lit(0), num_positions - 1, chunk_size)))
        .withColumn("span", least(chunk_size, num_positions - chunk_start))
        .select(
            "node",
            "picks",
            "cut",
            "span",
            xxhash64("question_number", left(text, chunk_start)).alias("before"),
            substr(text, chunk_start + 1, chunk_size - 1 + skip_length).alias(
                "stretch"
            ),
            xxhash64(substr(text, chunk_start + chunk_size + skip_length)).alias(
                "after"
            ),
        )
    )
    return chunks.withColumn("place", explode(sequence(lit(0), chunk_size - 1))).select(
        "node",
        "picks",
        xxhash64("before", left("stretch", offset)).alias("before"),
        xxhash64("after", substr("stretch", offset + 1 + skip_length)).alias("after"),
    )


def with_canonical_spellings(statement_counts: DataFrame) -> DataFrame:
    """Add ``canonical`` and ``hops`` columns to the per-question statement counts (``picks``).

    A statement's parent is its most frequent neighbour at edit distance 1, provided that neighbour has
    a higher count. Node IDs are assigned by descending frequency, so the parent is the minimum ID under
    any shared key and no pairs are generated. A key has at most one statement per character in use.
    """
    nodes = materialise(
        with_row_number(
            statement_counts,
            [],
            [desc("picks"), "statement", "question_number"],
            "node",
        )
    )
    neighbour_window = Window.partitionBy("before", "after")
    parents = (
        build_typo_join_keys(repartition_across_cores(nodes, "node"))
        .withColumns(
            {
                "parent": F.min("node").over(neighbour_window),
                "most": F.max("picks").over(neighbour_window),
            }
        )
        .filter(col("most") > col("picks"))
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    root_spellings = nodes.select(
        col("node").alias("root"), col("statement").alias("canonical")
    )
    return nodes.join(
        find_roots(parents).join(root_spellings, "root"), "node", "left"
    ).select(
        *statement_counts.columns,
        coalesce("canonical", "statement").alias("canonical"),
        coalesce("hops", lit(0)).alias("hops"),
    )


def canonical_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each free-text statement to its canonical spelling through a chain of single-character edits."""
    statements = extract_statements(read_submissions(spark, data_dir))
    return with_canonical_spellings(
        statements.groupBy("question_number", "statement").agg(
            count("*").alias("picks")
        )
    )
