"""Wall clocks, UTC instants and offsets.

Every expression here is independent of the session time zone: times are
`timestamp_ntz`, built from parsed fields with `try_make_timestamp_ntz` and
moved by explicit day-time intervals, never through a zone-aware cast.

The two text parsers are DataFrame transforms: one projection extracts the
fields (a single regular-expression rewrite and a split) and a one-element
generator computes the value from them, so each parse runs once per row
however often later filters and projections use the result.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.functions.places import utc_offset
from eventmarts.functions.text import WHITESPACE, col_of, strip

# 05-Apr-68 14:30:00, optionally followed by an alphabetic zone name.
_DAY_MONTHNAME_YY = r"(\d{1,2})-([A-Za-z]{3})-(\d{2})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})(?:\s+[A-Za-z]+)?"
# 04/05/1968 14:30:00
_MONTH_DAY_YYYY = r"(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})"
_LOCAL_TIME = rf"\A(?:{_DAY_MONTHNAME_YY}|{_MONTH_DAY_YYYY})\z"

# Report times, as one alternation so that each group has a fixed number:
# ISO-8601 date with optional time, fraction and offset (groups 1-10),
# yyyyMMddHHmm (11-15) and yyyy/MM/dd HH:mm[:ss] (16-21).
_REPORT_TIME = (
    r"\A(?:"
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(?:([+-])(\d{2})(?::?(\d{2}))?)?)?"
    r"|(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})"
    r"|(\d{4})/(\d{1,2})/(\d{1,2})\s+(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?"
    r")\z"
)

_TMP = "__eventmarts_t"


def _month_numbers() -> Column:
    """Map of upper-case month abbreviation to month number."""
    pairs = ((name.upper(), number) for number, name in enumerate(config.MONTH_ABBREVIATIONS, start=1))
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(pairs)])


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _timestamp(year: Column, month: Column, day: Column, hour: Column, minute: Column,
               seconds: Column) -> Column:
    """A wall clock from fields, NULL for impossible dates or times (second 60 included)."""
    ok = (hour <= 23) & (minute <= 59) & (seconds < 60)
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds))


def _parts(text: Column, pattern: str, replacement: str) -> Column:
    """Fields of text matching one of the alternatives of `pattern`, as an array.

    One regexp_replace rewrites the text as the fields of whichever
    alternative matched, joined by '|' (groups of the other alternatives
    are empty), and a split turns that into an array. NULL when the text
    does not match. Keeping the parse to one expression per row means that
    when Catalyst pushes a filter on the result down and inlines it, the
    expression grows linearly, not multiplicatively.
    """
    return F.when(text.rlike(pattern), F.split(F.regexp_replace(text, pattern, replacement), r"\|", -1))


def _with_value(df: DataFrame, parts_name: str, parts: Column, out: str, value: Column) -> DataFrame:
    """Add `out` computed from a fields column, then drop the fields.

    The value is produced by a one-element explode, which Catalyst treats
    as a generator: a later filter on `out` cannot be pushed below it, so
    the parse is never copied into filter predicates and runs once per row.
    """
    return (
        df.withColumn(parts_name, parts)
        .select("*", F.explode(F.array(value)).alias(out))
        .drop(parts_name)
    )


def with_local_time_text(df: DataFrame, text: str, zone: str, out: str,
                         as_of_year: int = config.AS_OF_YEAR) -> DataFrame:
    """Add `out`: a confirmed-archive local time as 'yyyy-MM-ddTHH:mm:ss±HH:MM' text.

    Accepts 'dd-Mon-yy HH:mm:ss' (month name in any case, an optional zone
    name that is ignored) and 'MM/dd/yyyy HH:mm:ss', with one- or two-digit
    fields. A two-digit year is 2000 + yy; a year after `as_of_year` loses a
    century. The clock is never shifted: the offset of the zone label is
    appended as text. Unparseable text gives NULL.
    """
    p = f"{_TMP}_parts"
    # day | month name | yy | month number | yyyy | hour | minute | second
    parts = _parts(strip(text), _LOCAL_TIME, "$1$8|$2|$3|$7|$9|$4$10|$5$11|$6$12")
    field = [F.col(p)[i] for i in range(8)]
    day = _int(field[0])
    month = F.coalesce(F.try_element_at(_month_numbers(), F.upper(field[1])), _int(field[3]))
    parsed_year = F.coalesce(_int(field[2]) + 2000, _int(field[4]))
    hour, minute, second = _int(field[5]), _int(field[6]), _int(field[7])
    year = F.when(parsed_year > as_of_year, parsed_year - 100).otherwise(parsed_year)
    zero = F.lit(0)
    valid = (
        (parsed_year >= 1)
        & F.try_make_timestamp_ntz(parsed_year, month, day, zero, zero, zero).isNotNull()
        & _timestamp(year, month, day, hour, minute, second).isNotNull()
    )
    clock = F.format_string("%04d-%02d-%02dT%02d:%02d:%02d", year, month, day, hour, minute, second)
    return _with_value(df, p, parts, out, F.when(valid, F.concat(clock, utc_offset(zone))))


def with_utc_instant(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add `out`: a preliminary report time as a UTC `timestamp_ntz`.

    'Z' and a final '+00' mean UTC. Accepted are ISO-8601 date and time
    (joined by 'T' or a space, seconds and fraction optional, optional
    offset in hours or hours and minutes) or an ISO date alone, then 'yyyyMMddHHmm', 'yyyy/MM/dd HH:mm' and
    'yyyy/MM/dd HH:mm:ss'. A time with an offset is converted to UTC; one
    without is taken as UTC. Anything else gives NULL.
    """
    p = f"{_TMP}_parts"
    normalized = F.regexp_replace(F.regexp_replace(strip(text), "Z", "+00:00"), r"\+00\z", "+00:00")
    # year | month | day | hour | minute | second | fraction | sign | offset hours | offset minutes
    parts = _parts(normalized, _REPORT_TIME, "$1$11$16|$2$12$17|$3$13$18|$4$14$19|$5$15$20|$6$21|$7|$8|$9|$10")
    field = [F.col(p)[i] for i in range(10)]

    def number(c: Column) -> Column:
        return F.coalesce(_int(c), F.lit(0))

    year, month, day = _int(field[0]), _int(field[1]), _int(field[2])
    hour, minute, second = number(field[3]), number(field[4]), number(field[5])
    seconds = F.concat(
        second.cast("string"), F.lit("."), F.rpad(F.substring(field[6], 1, 6), 6, "0"),
    ).cast("decimal(8,6)")
    sign = F.when(field[7] == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_hours, offset_minutes = number(field[8]), number(field[9])
    shift = F.make_dt_interval(F.lit(0), F.lit(0), sign * (offset_hours * 60 + offset_minutes), F.lit(0))
    local = _timestamp(year, month, day, hour, minute, seconds)
    value = F.when((offset_hours <= 23) & (offset_minutes <= 59), local - shift)
    return _with_value(df, p, parts, out, value)


def split_event_time(text: Column | str) -> tuple[Column, Column, Column]:
    """Split '2023-03-26T17:15:00-06:00' into (wall clock, UTC instant, offset).

    The UTC instant is the wall clock minus the offset as written, even an
    offset beyond any real zone. NULL text gives three NULLs.
    """
    pattern = r"\A(.*)(([+-])(\d{2}):(\d{2}))\z"
    # clock | offset | sign | hours | minutes
    parts = _parts(col_of(text), pattern, "$1|$2|$3|$4|$5")
    local = parts[0].try_cast("timestamp_ntz")
    sign = F.when(parts[2] == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (_int(parts[3]) * 60 + _int(parts[4]))
    return local, local - F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.lit(0)), parts[1]


def format_event_time(clock: Column | str, offset: Column | str) -> Column:
    """Render a wall clock as ISO text with its offset appended unchanged.

    A fraction is written as six digits, and only when it is not zero. A NULL
    clock gives NULL; a NULL or empty offset adds nothing.
    """
    text = col_of(clock).cast("string")
    fraction = F.regexp_extract(text, r"\.(\d+)\z", 1)
    iso = F.concat(
        F.regexp_replace(F.substring(text, 1, 19), " ", "T"),
        F.when(fraction != "", F.concat(F.lit("."), F.rpad(fraction, 6, "0"))).otherwise(F.lit("")),
    )
    return F.concat(iso, F.coalesce(col_of(offset), F.lit("")))


def utc_iso_text(instant: Column | str) -> Column:
    """A UTC instant as 'yyyy-MM-ddTHH:mm:ss+00:00'."""
    return format_event_time(instant, F.lit("+00:00"))


def instant_micros(instant: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a `timestamp_ntz`, whatever the session zone."""
    c = col_of(instant)
    whole = (
        F.unix_date(c.cast("date")).cast("long") * 86_400_000_000
        + F.hour(c).cast("long") * 3_600_000_000
        + F.minute(c).cast("long") * 60_000_000
    )
    return whole + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")


__all__ = [
    "WHITESPACE", "format_event_time", "instant_micros", "split_event_time", "utc_iso_text",
    "with_local_time_text", "with_utc_instant",
]
