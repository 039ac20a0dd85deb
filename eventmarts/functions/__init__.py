"""Column expressions that clean and type feed text.

Each function takes and returns a `Column` made only of built-in Spark
expressions, so cleaning stays inside whole-stage code generation.
"""

from eventmarts.functions.codes import rating_code, report_id
from eventmarts.functions.numbers import as_double, as_int, damage_usd
from eventmarts.functions.places import cohort_flag, state_code, utc_offset
from eventmarts.functions.text import blank_to_null, strip
from eventmarts.functions.times import (
    format_event_time,
    instant_micros,
    split_event_time,
    utc_iso_text,
    with_local_time_text,
    with_utc_instant,
)

__all__ = [
    "as_double", "as_int", "blank_to_null", "cohort_flag", "damage_usd", "format_event_time",
    "instant_micros", "rating_code", "report_id", "split_event_time", "state_code", "strip",
    "utc_iso_text", "utc_offset", "with_local_time_text", "with_utc_instant",
]
