"""Published event records: the 31-field camelCase shape of a fact row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.functions import format_event_time

# Published field name and the fact column it comes from, in record order.
PAYLOAD_FIELDS: tuple[tuple[str, str], ...] = (
    ("eventKey", "event_key"), ("eventId", "event_id"), ("regionIds", ""), ("occurredAt", ""),
    ("state", "state"), ("county", "county"), ("beginLocation", "begin_location"),
    ("endLocation", "end_location"), ("ratingCode", "rating_code"), ("scaleSystem", "scale_system"),
    ("ratingValue", "rating_value"), ("windEstimateLowMph", "wind_estimate_low_mph"),
    ("windEstimateHighMph", "wind_estimate_high_mph"), ("windEstimateNote", "wind_estimate_note"),
    ("pathLengthMiles", "path_length_miles"), ("pathWidthYards", "path_width_yards"),
    ("beginLatitude", "begin_latitude"), ("beginLongitude", "begin_longitude"),
    ("endLatitude", "end_latitude"), ("endLongitude", "end_longitude"), ("injuries", "injuries"),
    ("fatalities", "fatalities"), ("propertyDamageUsd", "property_damage_usd"),
    ("cropDamageUsd", "crop_damage_usd"), ("narrative", "narrative"), ("sourceUrl", "source_url"),
    ("sourceAttribution", "source_attribution"), ("wfo", "wfo"), ("recordStatus", "record_status"),
    ("sourceSystem", "source_system"), ("isSurveyedTrack", "is_surveyed_track"),
)
PAYLOAD_NAMES: tuple[str, ...] = tuple(name for name, _ in PAYLOAD_FIELDS)


def payload_columns() -> list:
    """The record's columns, computed from fact columns."""
    regions = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(name)) for name, flag, _ in config.COHORTS]))
    computed = {
        "regionIds": regions,
        "occurredAt": format_event_time("occurred_at", "occurred_at_utc_offset"),
    }
    return [(computed[name] if name in computed else F.col(column)).alias(name) for name, column in PAYLOAD_FIELDS]


def event_payloads(fact: DataFrame) -> DataFrame:
    """One published record per fact row, NULL fields kept.

    regionIds lists 'alabama', 'dixie', 'tornado' for the true flags in that
    order; occurredAt is the wall clock with its offset. The intensity class
    and the UTC instant are not published.
    """
    return fact.select(*payload_columns())


def payload_json(payload_names: tuple[str, ...] = PAYLOAD_NAMES):
    """Compact JSON text of a record, NULL fields written out, non-ASCII escaped."""
    return F.to_json(
        F.struct(*[F.col(n) for n in payload_names]),
        {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"},
    )
