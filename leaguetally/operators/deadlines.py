"""Parse submission timestamps and flag late entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from leaguetally.functions.times import parse_form_time
from leaguetally.operators.joins import lookup_join


def with_timing(submissions: DataFrame, leagues: DataFrame) -> DataFrame:
    """Add ``sent_at`` and ``after_close``.

    The deadline check falls back to ``received_at`` if the form timestamp cannot be parsed. Entries
    without a known deadline are never late.
    """
    deadlines = leagues.select("league_id", "closes_at")
    is_late = coalesce("sent_at", "received_at") > col("closes_at")
    return (
        lookup_join(submissions, deadlines, ["league_id"], ["submission_id"], "left")
        .withColumn("sent_at", parse_form_time(col("form_time")))
        .withColumn("after_close", coalesce(is_late, lit(False)))
        .drop("closes_at")
    )
