"""State names, cohort flags and zone offsets."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.functions.text import col_of, strip


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def state_code(state: Column | str, names: dict[str, str] = config.STATE_NAME_TO_CODE) -> Column:
    """Map a full state name in any letter case to its code; other text passes through.

    No trimming or case change is applied to text that is not a full name,
    so 'al' stays 'al' and NULL stays NULL.
    """
    s = col_of(state)
    return F.coalesce(F.try_element_at(_literal_map(names), F.upper(s)), s)


def utc_offset(zone: Column | str,
               abbreviations: dict[str, str] = config.ZONE_ABBREVIATION_OFFSETS,
               default: str = config.DEFAULT_UTC_OFFSET) -> Column:
    """Turn a zone label such as 'CST-6', 'cst' or 'EDT' into '±HH:MM' text.

    A label of letters, a sign and one or two digits gives that hour offset.
    Otherwise a known abbreviation gives its offset, and anything else,
    NULL and empty included, gives the default. Never NULL.
    """
    z = F.upper(strip(col_of(zone)))
    pattern = r"\A[A-Z]+([+-])(\d{1,2})\z"
    explicit = F.concat(
        F.regexp_extract(z, pattern, 1), F.lpad(F.regexp_extract(z, pattern, 2), 2, "0"), F.lit(":00"),
    )
    return (
        F.when(z.rlike(pattern), explicit)
        .otherwise(F.coalesce(F.try_element_at(_literal_map(abbreviations), z), F.lit(default)))
    )


def cohort_flag(state: Column | str, members: tuple[str, ...]) -> Column:
    """True when the state is one of the members; NULL for a NULL state."""
    return col_of(state).isin(*members)
