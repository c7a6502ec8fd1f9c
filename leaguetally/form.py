"""Entry form layout and the key columns that identify teams and answer key rows."""

from dataclasses import dataclass

TIME_HEADER = "Timestamp"
IDENTITY_COLUMNS = ["player_name", "team", "pay_type", "split_type"]

# Hosted form layout, by zero-based question position. Downloaded forms may have any number of columns.
QUESTIONS = range(49)
FREE_TEXT_QUESTIONS = (25, 26)
COUNTING_QUESTION = 48
CHOICE_QUESTIONS = tuple(
    p for p in QUESTIONS if p not in (*FREE_TEXT_QUESTIONS, COUNTING_QUESTION)
)
FIXED_CHOICES = {
    ("Lives", "Dies"): tuple(range(23)),
    ("Yes", "No"): (*range(30, 40), 44, 45),
}
PAYING, FREE = "Paying", "Free"

SEASON_WEEKS = range(1, 7)

TEAM = ["league_id", "team", "pay_type"]
LEAGUE_WEEK = ["league_id", "week"]
TEAM_WEEK = ["league_id", "week", "team", "pay_type"]
LEAGUE_QUESTION = ["league_id", "question_number"]
KEY_QUESTION = ["league_id", "week", "question_number"]
RULING_COLUMNS = ["points", "included", "multiple_answers", "correct_answer"]


def column_of(position: int) -> str:
    """Return the ``submissions`` answer column name for a question position, e.g. ``q07``."""
    return f"q{position:02d}"


def number_of(position: int) -> str:
    """Return the answer key's question number for a question position, e.g. ``Q07``."""
    return f"Q{position:02d}"


FREE_TEXT_NUMBERS = [number_of(position) for position in FREE_TEXT_QUESTIONS]


@dataclass(frozen=True)
class SplitRule:
    """Specifies which questions hold multiple statements in one cell and how to split them."""

    questions: tuple[str, ...] = ("Q26",)
    delimiter: str = "."
    parts: int = 2

    def __post_init__(self) -> None:
        if self.parts < 1 or not self.delimiter:
            raise ValueError("a split needs a delimiter and at least one part")


TWO_STATEMENTS = SplitRule()
