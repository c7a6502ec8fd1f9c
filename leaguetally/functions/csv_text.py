"""Parse and format CSV text stored in a column.

Spark's CSV source requires one schema for all files, but the column count varies by league.
These expressions split CSV text into records and fields without leaving the JVM.

Commas separate fields, and LF or CRLF ends a record. A field that starts with a double quote may contain
commas, line breaks and doubled quotes; if unterminated, it extends to the end of the input. Other quotes,
backslashes and lone carriage returns are treated as literals.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers never backtrack, so matching takes linear time and constant stack space.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
QUOTED_PATTERN = rf'"{QUOTED_CONTENT_PATTERN}"?+'
FIELD_PATTERN = rf"(?:{QUOTED_PATTERN})?+[^,]*+"
RECORD_PATTERN = rf'\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)((?:{QUOTED_PATTERN})?+(?:[^"\r\n]++|(?<=,){QUOTED_PATTERN}|"|\r(?!\n))*+)'


def split_records(text: Column) -> Column:
    """Split CSV text into raw records, header first, skipping any byte-order mark and empty lines."""
    return regexp_extract_all(text, lit(RECORD_PATTERN), 1)


def has_records(text: Column) -> Column:
    """Return whether a record follows the header, scanning only as far as the start of that record."""
    return text.rlike(rf"\A{RECORD_PATTERN}(?:\r?\n)*+(?!\z)")


def split_fields(record: Column) -> Column:
    """Split a record into untrimmed values. Empty fields become null, even when quoted."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({FIELD_PATTERN})"), 1
    )
    return transform(
        when(record.contains('"'), quote_aware_fields).otherwise(split(record, ",")),
        _parse_field,
    )


def _parse_field(field: Column) -> Column:
    content, suffix = (
        regexp_extract(field, rf'(?s)"({QUOTED_CONTENT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    unquoted = replace(field, lit('"'), lit(""))
    has_only_outer_quotes = field.endswith('"') & (
        octet_length(field) - octet_length(unquoted) == 2
    )
    return (
        when(field.isin("", '"', '""'), None)
        .when(~field.startswith('"'), field)
        .when(has_only_outer_quotes, unquoted)
        .otherwise(concat(replace(content, lit('""'), lit('"')), suffix))
    )


def header_fields(text: Column) -> Column:
    """Return the first record's values, or an array with a single null if there are no records."""
    return split_fields(regexp_extract(text, RECORD_PATTERN, 1))


def quote(value: Column) -> Column:
    """Format a value as a CSV field. Null is written as an empty field, so empty strings must be quoted."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    has_special_chars = (
        value.contains(",")
        | value.contains('"')
        | value.contains("\r")
        | value.contains("\n")
    )
    return when((value == "") | has_special_chars, quoted).otherwise(
        coalesce(value, lit(""))
    )


def join_fields(values: Column) -> Column:
    """Format an array of strings as a CSV record without a line terminator."""
    return array_join(transform(values, quote), ",")
