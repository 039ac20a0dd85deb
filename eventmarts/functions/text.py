"""Text helpers shared by the cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a feed may pad values with: ASCII white space plus the Unicode
# separators that Python's str.strip also removes.
WHITESPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# A plain signed decimal number with an optional exponent: no NaN, infinity,
# hex, type suffix or digit separators.
DECIMAL_NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding white space, tabs and line breaks included."""
    return F.regexp_replace(col_of(c), rf"^{WHITESPACE}+|{WHITESPACE}+\z", "")


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; everything else is unchanged."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole text matches the pattern (NULL for NULL text)."""
    return c.rlike(rf"\A(?:{pattern})\z")
