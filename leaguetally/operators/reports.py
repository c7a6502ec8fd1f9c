"""Format CSV lines for the two organiser-facing files: the question template and the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from leaguetally.form import LEAGUE_WEEK, SEASON_WEEKS, TEAM
from leaguetally.functions import labels
from leaguetally.functions.csv_text import join_fields, quote
from leaguetally.functions.text import plain_decimal
from leaguetally.operators.history import team_seasons

# Answer key workbooks are created from the template, so they are read using these same headers.
TEMPLATE_HEADERS = {
    "question_number": "questionNumber",
    "question_full": "questionFull",
    "question": "question",
    "points": "points",
}


def format_template_lines(catalog: DataFrame) -> DataFrame:
    """Format each league's template as ``line`` values, with ``position`` as the sort key and the header at -1."""
    record = join_fields(
        array(*(col(name).cast("string") for name in TEMPLATE_HEADERS))
    )
    leagues = catalog.select("league_id").distinct()
    headers = leagues.withColumns(
        {"position": lit(-1), "line": lit(",".join(TEMPLATE_HEADERS.values()))}
    )
    return headers.unionByName(
        catalog.select("league_id", "position", record.alias("line"))
    )


def format_result_lines(report: DataFrame) -> DataFrame:
    """Format each league's result lines from the output of `attach_published`, with the header at rank 0."""
    week = col("week")
    header = _format_header(
        [
            _format_week_labels(week, lit(True)),
            _join_fields_or_null(col("earlier_labels")),
        ]
    )
    week_values = _format_week_values(week, lit(True), col("rank"), col("score"))
    record = _format_record([week_values, _join_fields_or_null(col("earlier_figures"))])
    layouts = report.select("league_id", "week", "earlier_labels").distinct()
    return _union_headers_and_records(
        layouts.select("league_id", header), report.select(*TEAM, "rank", record)
    )


def format_season_lines(
    history: DataFrame, weeks: Sequence[int] = SEASON_WEEKS
) -> DataFrame:
    """Format the result lines for each league's latest week from its standings history."""
    return format_team_season_lines(
        team_seasons(history, weeks), history.filter(col("week").isin(*weeks))
    )


def format_team_season_lines(
    seasons: DataFrame, league_weeks: DataFrame, *extra_cols: str
) -> DataFrame:
    """Format result lines from `team_seasons`, with headers for ``league_weeks``, passing through ``extra_cols``."""
    header = transform("weeks", lambda week, i: _format_week_labels(week, i == 0))
    record = transform(
        "weeks",
        lambda item, i: _format_week_values(
            item["week"], i == 0, item["rank"], item["score"]
        ),
    )
    distinct_weeks = league_weeks.select(*LEAGUE_WEEK).distinct()
    layouts = distinct_weeks.groupBy("league_id").agg(
        sort_array(collect_list("week"), asc=False).alias("weeks")
    )
    records = seasons.select(
        *TEAM,
        get("weeks", 0)["rank"].alias("rank"),
        _format_record([record]),
        *extra_cols,
    )
    return _union_headers_and_records(
        layouts.select("league_id", _format_header([header])), records
    )


def _union_headers_and_records(headers: DataFrame, records: DataFrame) -> DataFrame:
    return records.unionByName(
        headers.withColumn("rank", lit(0)), allowMissingColumns=True
    )


def _format_header(week_labels: list[Column]) -> Column:
    return concat_ws(
        ",", lit(labels.TEAM_LABEL), lit(labels.PAY_TYPE_LABEL), *week_labels
    ).alias("line")


def _format_record(week_values: list[Column]) -> Column:
    return concat_ws(
        ",", quote(col("team")), quote(col("pay_type")), *week_values
    ).alias("line")


def _format_week_labels(week: Column, is_latest: Column) -> Column:
    movement = when(is_latest & (week > 1), labels.MOVEMENT_LABEL)
    return concat_ws(",", labels.rank_label(week), movement, labels.score_label(week))


def _format_week_values(
    week: Column, is_latest: Column, rank: Column, score: Column
) -> Column:
    rank, movement, score = (
        coalesce(value.cast("string"), lit(""))
        for value in (rank, col("movement"), plain_decimal(score))
    )
    return concat_ws(",", rank, when(is_latest & (week > 1), movement), score)


def _join_fields_or_null(values: Column) -> Column:
    return when(size(values) > 0, join_fields(values))


def result_order() -> list[Column]:
    """Return the sort order for results: best rank first, with tie-breakers for deterministic output."""
    return [
        asc("rank"),
        asc_nulls_last("team"),
        asc_nulls_last("pay_type"),
        asc("line"),
    ]


def with_display_headers(report: DataFrame) -> DataFrame:
    """Rename a season report's columns to the headers shown to entrants."""
    weekly_headers = {
        f"{name}_{week}": label.format(week=week)
        for week in SEASON_WEEKS
        for name, label in (("rank", labels.RANK_LABEL), ("score", labels.SCORE_LABEL))
    }
    fixed_headers = {
        "team": labels.TEAM_LABEL,
        "pay_type": labels.PAY_TYPE_LABEL,
        "movement": labels.MOVEMENT_LABEL,
    }
    return report.withColumnsRenamed({**fixed_headers, **weekly_headers})
