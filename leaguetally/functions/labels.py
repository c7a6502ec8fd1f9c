"""Column headers of the published results."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract

# Display headers. Parsing previously published files depends on these exact strings.
TEAM_LABEL = "Team"
PAY_TYPE_LABEL = "Pay Type"
RANK_LABEL = "Episode {week} Rank"
MOVEMENT_LABEL = "Movement from Previous Episode"
SCORE_LABEL = "Episode {week} Score"
WEEKLY_LABEL_PATTERN = r"\AEpisode (0|[1-9][0-9]{0,8}) (?:Rank|Score)\z"


def rank_label(week: Column) -> Column:
    """Return the rank column header for a week."""
    return _format_week_label(RANK_LABEL, week)


def score_label(week: Column) -> Column:
    """Return the score column header for a week."""
    return _format_week_label(SCORE_LABEL, week)


def week_of_label(label: Column) -> Column:
    """Extract the week number from a rank or score header. Return null for any other header."""
    return regexp_extract(label, WEEKLY_LABEL_PATTERN, 1).try_cast("int")


def _format_week_label(label: str, week: Column) -> Column:
    prefix, _, suffix = label.partition("{week}")
    return concat(lit(prefix), week.cast("string"), lit(suffix))
