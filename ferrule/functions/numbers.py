"""Number recognition for text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferrule.functions.text import strip_control

# A number in decimal or exponent notation: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.  ``\z`` anchors
# at the very end (``$`` would also accept a trailing line break).
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_number(col: Column) -> Column:
    """True when the text is a decimal or exponent-notation number, as written."""
    return F.coalesce(col.rlike(NUMBER_PATTERN), F.lit(False))


def trim_space(col: Column) -> Column:
    """Remove surrounding white space (any character at or below U+0020)."""
    return strip_control(col)


def is_number_trimmed(col: Column) -> Column:
    """``is_number`` after surrounding white space is removed."""
    return is_number(trim_space(col))


def to_double(col: Column) -> Column:
    """Parse a text already known to be a number (null stays null)."""
    return trim_space(col).try_cast("double")
