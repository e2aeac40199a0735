"""Text functions as Spark column expressions: whitespace cleaning, word counts
and line splitting, with Python's notion of white space and line breaks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 white-space code points of Python's str.split() and re's \s, as a Java
# regex class body: U+0009-U+000D, U+001C-U+001F, U+0085 and the Unicode
# separators (\p{Z}: U+0020, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000).
WS = "\\t-\\r\\x1c-\\x1f\\x85\\p{Z}"

# Line breaks of Python's str.splitlines(): CRLF, or one of U+000A-U+000D,
# U+001C-U+001E, U+0085, U+2028, U+2029.
EOL = "\\r\\n|[\\n-\\r\\x1c-\\x1e\\x85\\x{2028}\\x{2029}]"


def clean_text(c: Column) -> Column:
    """Null -> ''; every run of white space -> one space; ends trimmed."""
    return F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), f"[{WS}]+", " "))


def word_count(c: Column) -> Column:
    """Number of maximal runs of non-white-space characters; 0 for null or ''."""
    return F.regexp_count(F.coalesce(c, F.lit("")), F.lit(f"[^{WS}]+")).cast("bigint")


def split_lines(c: Column) -> Column:
    """Lines without their breaks; a break at the very end does not start an
    empty last line, and '' has no lines."""
    parts = F.split(c, EOL, -1)
    n = F.size(parts)
    drop_last = (n > 0) & (F.element_at(parts, -1) == F.lit(""))
    return F.when(c == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.when(drop_last, F.slice(parts, 1, n - 1)).otherwise(parts))
