"""Expressions for parsing single CSV lines, with double quotes, backslash escapes and no trimming."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,'
# Group 2 captures a dangling backslash left by truncation; group 1 captures everything before it.
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?s)^((?:{_FIELD_PATTERN})*+"{_QUOTED_CONTENT_PATTERN})(\\?)\z'
)
_INTEGER_PATTERN = r"^[+-]?\d++\z"


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted field."""
    return line.rlike(_UNCLOSED_QUOTE_PATTERN)


def field_count(line: Column) -> Column:
    """Count the fields in a line. A trailing comma adds an empty field."""
    return F.regexp_count(line, F.lit(rf"(?s)\G{_FIELD_PATTERN}")) + 1


def split_fields(line: Column) -> Column:
    """Split a line into an array of raw fields, each with a trailing comma."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"(?s)\G{_FIELD_PATTERN}"), 0
    )


def parse_fields(line: Column, field_names: list[str]) -> Column:
    """Parse a line into a struct of strings, with null for empty or missing fields.

    An unclosed quote extends to the end of the line. It is closed before parsing, because Spark's
    parser misreads a line truncated right after the opening quote or inside an escape sequence.
    Extra fields are dropped first, because the parser fails on lines with very many fields.
    """
    truncated_line = F.regexp_replace(
        line, rf"(?s)^((?:{_FIELD_PATTERN}){{{len(field_names)}}}).+", "$1"
    )
    repaired_line = F.regexp_replace(truncated_line, _UNCLOSED_QUOTE_PATTERN, '$1$2$2"')
    return F.from_csv(
        repaired_line, ", ".join(f"{name} string" for name in field_names)
    )


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed digit string. Returns null if invalid or on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
