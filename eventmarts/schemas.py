"""Declared schemas. Nothing in the pipeline infers a schema."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B, TS = (
    T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType(),
    T.TimestampNTZType(),
)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The enforced event fact contract, in output order.
FACT_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("event_key", S), ("event_id", S), ("occurred_at", TS), ("occurred_at_utc", TS),
    ("occurred_at_utc_offset", S), ("state", S), ("county", S), ("begin_location", S),
    ("end_location", S), ("rating_code", S), ("scale_system", S), ("rating_value", I),
    ("intensity_class", S), ("wind_estimate_low_mph", I), ("wind_estimate_high_mph", I),
    ("wind_estimate_note", S), ("path_length_miles", D), ("path_width_yards", I),
    ("begin_latitude", D), ("begin_longitude", D), ("end_latitude", D), ("end_longitude", D),
    ("injuries", I), ("fatalities", I), ("property_damage_usd", D), ("crop_damage_usd", D),
    ("narrative", S), ("source_url", S), ("is_alabama", B), ("is_dixie_cohort", B),
    ("is_tornado_cohort", B), ("source_attribution", S), ("wfo", S), ("record_status", S),
    ("source_system", S), ("is_surveyed_track", B),
)
FACT_SCHEMA = struct(*FACT_COLUMNS)
FACT_COLUMN_NAMES: tuple[str, ...] = tuple(name for name, _ in FACT_COLUMNS)

INTENSITY_SCHEMA = struct(
    ("rating_code", S), ("scale_system", S), ("rating_value", I), ("intensity_class", S),
    ("wind_estimate_low_mph", I), ("wind_estimate_high_mph", I), ("wind_estimate_note", S),
)

RAW_CONFIRMED_COLUMNS: tuple[str, ...] = (
    "event_id", "event_type", "state", "county", "occurred_at", "cz_timezone",
    "begin_location", "end_location", "tor_f_scale", "tor_length", "tor_width",
    "begin_lat", "begin_lon", "end_lat", "end_lon", "injuries_direct", "deaths_direct",
    "property_damage_usd", "crop_damage_usd", "event_narrative", "source_url",
)

# The stored raw confirmed table: its columns, and the archive file that each row came from.
RAW_CONFIRMED_SCHEMA = struct(
    *[(name, D if name.endswith("_usd") else S) for name in RAW_CONFIRMED_COLUMNS], ("file_name", S), ("data_year", I),
)

RAW_PRELIMINARY_SCHEMA = struct(
    ("report_id", S), ("valid_at", S), ("report_type", S), ("state", S), ("county", S),
    ("city", S), ("source", S), ("remark", S), ("latitude", D), ("longitude", D), ("wfo", S),
    ("magnitude", S), ("magnitude_qualifier", S), ("source_url", S), ("fetched_at", TS),
)

STAGED_CONFIRMED_COLUMNS: tuple[str, ...] = (
    "event_id", "occurred_at", "occurred_at_utc", "occurred_at_utc_offset", "state",
    "county", "begin_location", "end_location", "rating_code", "path_length_miles",
    "path_width_yards", "begin_latitude", "begin_longitude", "end_latitude", "end_longitude",
    "injuries", "fatalities", "property_damage_usd", "crop_damage_usd", "narrative",
    "source_url",
)
STAGED_PRELIMINARY_COLUMNS: tuple[str, ...] = STAGED_CONFIRMED_COLUMNS + (
    "source_attribution", "wfo", "fetched_at",
)

REPORT_LINE_COLUMNS: tuple[str, ...] = (
    "file_name", "line_number", "landed_at", "valid", "typetext", "state", "county", "city",
    "source", "remark", "lat", "lon", "wfo", "mag", "qualifier", "qualify",
)
