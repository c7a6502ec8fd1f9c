"""Clean and parse user-entered text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rint,
    split,
    trim,
    when,
)

CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))

# In Java regexes, this class matches exactly the 32 ASCII punctuation characters.
ASCII_PUNCTUATION = r"\p{Punct}"


def trim_controls(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs, line breaks and all other characters up to U+0020."""
    return btrim(text, lit(CONTROLS_AND_SPACE))


def normalise(text: Column) -> Column:
    """Lowercase text and remove ASCII punctuation, preserving whitespace, accents and curly quotes."""
    return regexp_replace(lower(text), ASCII_PUNCTUATION, "")


def plain(text: Column) -> Column:
    """Normalise text and trim surrounding spaces for statement comparison."""
    return trim(normalise(text))


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def split_on_literal(text: Column, delimiter: str) -> Column:
    """Split on every occurrence of a literal delimiter, keeping empty parts."""
    return split(text, re.escape(delimiter))


def get_split_part(text: Column, delimiter: str, index: Column | int) -> Column:
    """Split text and return the space-trimmed part at a zero-based index, or null if out of range."""
    return trim(get(split_on_literal(text, delimiter), index))


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches the entire text. Unlike ``$``, this does not ignore a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def guessed_count(text: Column) -> Column:
    """Parse one to nine ASCII digits, with optional surrounding spaces, as an integer. Return null otherwise."""
    return regexp_extract(text, r"\A *([0-9]{1,9}) *\z", 1).try_cast("int")


def plain_decimal(number: Column) -> Column:
    """Format a score in fixed-point notation, trimming trailing zeros but keeping at least one decimal: 41.0, 7.25."""
    padded = number.try_cast("decimal(38, 6)").cast("string")
    # Nearly all scores are multiples of 1/64 below ten million, which a string cast already formats correctly.
    can_cast_directly = (
        (number * 64 == rint(number * 64)) & (F.abs(number) < 1e7) & (number != 0)
    )
    return coalesce(
        when(~can_cast_directly, regexp_replace(padded, r"(?<!\.)0+\z", "")),
        number.cast("string"),
    )
