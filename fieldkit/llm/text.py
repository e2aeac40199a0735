"""Column expressions over whole texts that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the operators know it: space, tab, line feed, vertical tab,
# form feed and carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The text's words in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def without_spaces(text: Column) -> Column:
    """The text with all white space deleted; a null text counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, "")


def fold(id_col: Column) -> Column:
    """Fold 0 to 3 of a row, from the CRC-32 of its id written as text.

    Fold 2 is held out: no classifier learns from its labels."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % 4


HELD_OUT_FOLD = 2


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the given columns alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 53)) / F.lit(float(1 << 53))
