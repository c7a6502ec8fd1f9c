"""Parse published results: one CSV per league, with a rank and a score column added every week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    explode_outer,
    get,
    lit,
    regexp_extract,
    size,
    transform,
    trim,
    try_subtract,
    when,
)

from leaguetally.form import TEAM
from leaguetally.functions.csv_text import has_records, header_fields
from leaguetally.functions.labels import (
    MOVEMENT_LABEL,
    rank_label,
    score_label,
    week_of_label,
)
from leaguetally.sources.csv_files import parse_csv_records

TEAM_COLUMN_COUNT = 2


def parse_published_records(files: DataFrame) -> DataFrame:
    """Return one row per record, with its team and parallel ``labels`` and ``figures`` arrays.

    ``weeks`` lists the weeks for which the file has a column. Values in ``figures`` remain raw strings.
    """
    labels = _drop_team_fields(col("header"))
    return parse_csv_records(
        files, labels.alias("labels"), _parse_label_weeks(labels).alias("weeks")
    ).select(
        "league_id",
        "record_no",
        trim(get("fields", 0)).alias("team"),
        trim(get("fields", 1)).alias("pay_type"),
        "weeks",
        "labels",
        _drop_team_fields(col("fields")).alias("figures"),
    )


def parse_published_history(files: DataFrame) -> DataFrame:
    """Return one typed row per record and week. Only a file's latest week has a published movement."""
    week = col("week")
    movement = when(week == array_max("weeks"), _published_movement())
    return (
        parse_published_records(files)
        .withColumn("week", explode_outer("weeks"))
        .filter(week.isNotNull())
        .withColumns(
            {
                "rank": _published_rank(week),
                "score": _published_score(week),
                "movement": movement,
            }
        )
        .drop("weeks", "labels", "figures")
    )


def parse_published_standings(files: DataFrame) -> DataFrame:
    """Return one typed row per record, with values for the file's latest week and the week before."""
    week = col("week")
    return (
        parse_published_records(files)
        .withColumn("week", array_max("weeks"))
        .filter(week.isNotNull())
        .select(
            "league_id",
            "record_no",
            "team",
            "pay_type",
            "week",
            _published_rank(week).alias("rank"),
            _published_movement().alias("movement"),
            _published_score(week).alias("score"),
            _published_rank(week - 1).alias("previous_rank"),
            _published_score(week - 1).alias("previous_score"),
        )
    )


def with_published_week(files: DataFrame) -> DataFrame:
    """Add each file's latest week as ``published_week``; null if it has no records or no weekly columns."""
    text = col("csv_text")
    latest_week = array_max(_parse_label_weeks(_drop_team_fields(header_fields(text))))
    return files.withColumn("published_week", when(has_records(text), latest_week))


def attach_published(standings: DataFrame, records: DataFrame) -> DataFrame:
    """Left join the new standings to each team's published record.

    New teams get a null history, departed teams are dropped, and duplicate records yield duplicate rows.
    ``earlier_labels`` and ``earlier_figures`` hold the columns for weeks before ``week`` exactly as
    published, so rerunning a week replaces only its own columns.
    """
    week = col("week")
    league_labels = records.select("league_id", "labels").distinct()
    joined = standings.join(records.select(*TEAM, "figures"), TEAM, "left").join(
        league_labels, "league_id", "left"
    )
    earlier_labels = array_distinct(
        F.filter("labels", lambda label: week_of_label(label) < week)
    )
    return (
        joined.withColumn("earlier_labels", coalesce(earlier_labels, array()))
        .withColumns(
            {
                "previous_rank": _published_rank(week - 1),
                "previous_score": _published_score(week - 1),
            }
        )
        .withColumn("movement", try_subtract("previous_rank", "rank"))
        .withColumn("earlier_figures", transform("earlier_labels", _value_for_label))
        .drop("labels", "figures")
    )


def _value_for_label(label: Column) -> Column:
    """Look up a label's value in a `parse_published_records` row, using the first match if duplicated."""
    return get("figures", array_position("labels", label).cast("int") - 1)


def _published_rank(week: Column) -> Column:
    """Parse a week's rank from a `parse_published_records` row. ``3.0`` is 3; ``T3`` and ``2.5`` are null."""
    return _parse_integer(_value_for_label(rank_label(week)))


def _published_score(week: Column) -> Column:
    """Parse a week's score from a `parse_published_records` row; null unless it is a plain decimal."""
    return regexp_extract(
        _value_for_label(score_label(week)), r"\A *(-?[0-9]+(?:\.[0-9]+)?) *\z", 1
    ).try_cast("double")


def _published_movement() -> Column:
    """Parse the movement from a `parse_published_records` row; null unless it is a whole number."""
    return _parse_integer(_value_for_label(lit(MOVEMENT_LABEL)))


def _parse_integer(text: Column) -> Column:
    return regexp_extract(text, r"\A *(-?[0-9]+)(?:\.0+)? *\z", 1).try_cast("int")


def _parse_label_weeks(labels: Column) -> Column:
    return array_distinct(array_compact(transform(labels, week_of_label)))


def _drop_team_fields(values: Column) -> Column:
    return F.slice(values, TEAM_COLUMN_COUNT + 1, size(values))
