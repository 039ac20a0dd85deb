"""Lenient numeric parsing: bad text becomes NULL, never an error.

Each parser is one anchored regular expression whose groups hold the parts,
so the generated code evaluates the text a fixed, small number of times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmarts.functions.text import DECIMAL_NUMBER, WHITESPACE, col_of

# A number with optional surrounding white space.
_PADDED_NUMBER = rf"\A{WHITESPACE}*({DECIMAL_NUMBER}){WHITESPACE}*\z"
# A damage amount after upper-casing and comma removal: number, optional
# white space, optional K/M/B suffix, all optionally padded.
_DAMAGE = rf"\A{WHITESPACE}*({DECIMAL_NUMBER}){WHITESPACE}*([KMB]?){WHITESPACE}*\z"


def as_double(text: Column | str) -> Column:
    """The value of text that is a plain signed decimal number, else NULL.

    Surrounding white space is ignored. 'N/A', 'nan', 'inf', '1_0' and '1d'
    are not numbers here, although a bare cast would accept some of them.
    """
    t = col_of(text)
    return F.when(t.rlike(_PADDED_NUMBER), F.regexp_extract(t, _PADDED_NUMBER, 1).try_cast("double"))


def as_int(text: Column | str) -> Column:
    """as_double rounded half away from zero, when it fits a 32-bit integer."""
    return F.round(as_double(text), 0).try_cast("int")


def damage_usd(text: Column | str) -> Column:
    """Parse a damage amount such as '152.85K', '2.50M', '1,250K' or ' 2.5m ' into dollars.

    NULL, empty, 'UNK' and 'UNKNOWN' give NULL. A final K, M or B multiplies
    the number before it by a thousand, a million or a billion, in double
    precision. A bare suffix or any other text gives NULL.
    """
    t = F.regexp_replace(F.upper(col_of(text)), ",", "")
    suffix = F.regexp_extract(t, _DAMAGE, 2)
    scales = F.create_map(F.lit("K"), F.lit(1e3), F.lit("M"), F.lit(1e6), F.lit("B"), F.lit(1e9))
    multiplier = F.coalesce(F.try_element_at(scales, suffix), F.lit(1.0))
    return F.when(t.rlike(_DAMAGE), F.regexp_extract(t, _DAMAGE, 1).try_cast("double") * multiplier)
