"""String column expressions with the semantics of Java's String methods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from every token: comma and apostrophe (U+0027).
TOKEN_DELETED_CHARS = ",'"


# U+0000 to U+0020.
CONTROL_CHARS = "".join(map(chr, range(0x21)))


def split_dropping_trailing(col: Column, delimiter: str) -> Column:
    """Split on a single-character delimiter, dropping trailing empty parts.

    Mirrors Java's ``String.split`` with limit 0: ``''`` gives ``['']``, a
    string made only of delimiters gives ``[]``, leading and inner empty
    parts are kept.
    """
    stripped = F.rtrim(col, F.lit(delimiter))
    return F.when(
        col.endswith(delimiter),
        F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(stripped, delimiter)),
    ).otherwise(F.split(col, delimiter))


def count_parts(col: Column, delimiter: str) -> Column:
    """Number of parts ``split_dropping_trailing`` gives."""
    return F.size(split_dropping_trailing(col, delimiter))


def strip_control(col: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020 (Java ``trim``)."""
    return F.btrim(col, F.lit(CONTROL_CHARS))


def tokenize(col: Column) -> Column:
    """Headline tokens: split on single spaces, lower-case, delete ``,`` and ``'``.

    Trailing empty parts are dropped before characters are deleted, so ``'a ,'``
    has the tokens ``a`` and ``''``.  The whole text is changed at once and then
    split, which takes a fraction of the time of changing every token.
    """
    stripped = F.rtrim(col)
    return F.when((stripped == F.lit("")) & (col != F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(F.translate(F.lower(stripped), TOKEN_DELETED_CHARS, ""), " "))


def trim_trailing_dash(col: Column) -> Column:
    """Drop the last character when it is ``-`` (U+002D); only one dash goes.

    ``\\z`` anchors at the very end, so ``'a-\\n'`` keeps its dash.
    """
    return F.regexp_replace(col, r"-\z", "")
