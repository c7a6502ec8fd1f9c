"""Deduplicate submissions that were delivered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from leaguetally.operators.joins import with_likely_match


def deduplicate_submissions(submissions: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence ``count``.

    Duplicate rows always share a ``submission_id``, so the ids are counted first. Only rows whose id may be
    duplicated are held in memory and shuffled with all their answers.
    """
    duplicate_ids = (
        submissions.groupBy("submission_id").count().filter(col("count") > 1)
    )
    flagged = with_likely_match(
        submissions, duplicate_ids, ["submission_id"], "may_repeat"
    )
    unique_rows = flagged.filter(~col("may_repeat")).select(
        *submissions.columns, lit(1).cast("bigint").alias("count")
    )
    return unique_rows.union(
        flagged.filter("may_repeat").groupBy(*submissions.columns).count()
    )
