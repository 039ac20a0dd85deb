"""Conform both feeds into the event fact.

stage → tag cohorts → enrich (confirmed) or admit after the cutoff
(preliminary) → stamp provenance → union in contract order. The whole chain
is one logical plan: a broadcast join against the 13-row intensity
dimension, one scalar subquery for the cutoff, and no shuffle of event rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.functions import as_double, as_int, cohort_flag, rating_code, split_event_time
from eventmarts.schemas import FACT_COLUMNS, FACT_COLUMN_NAMES, STAGED_CONFIRMED_COLUMNS


def stage_confirmed(raw_confirmed: DataFrame) -> DataFrame:
    """Type and rename raw confirmed rows into staged tornado events.

    The local time text splits into wall clock, UTC instant and offset.
    Lengths and coordinates are read as doubles, widths and casualties as
    integers (rounded half away from zero); missing casualties become 0.
    """
    local, utc, offset = split_event_time("occurred_at")
    return raw_confirmed.where(F.col("event_type") == config.CONFIRMED_EVENT_TYPE).select(
        "event_id",
        local.alias("occurred_at"),
        utc.alias("occurred_at_utc"),
        offset.alias("occurred_at_utc_offset"),
        F.upper("state").alias("state"),
        "county",
        "begin_location",
        "end_location",
        F.upper("tor_f_scale").alias("rating_code"),
        as_double("tor_length").alias("path_length_miles"),
        as_int("tor_width").alias("path_width_yards"),
        as_double("begin_lat").alias("begin_latitude"),
        as_double("begin_lon").alias("begin_longitude"),
        as_double("end_lat").alias("end_latitude"),
        as_double("end_lon").alias("end_longitude"),
        F.coalesce(as_int("injuries_direct"), F.lit(0)).alias("injuries"),
        F.coalesce(as_int("deaths_direct"), F.lit(0)).alias("fatalities"),
        "property_damage_usd",
        "crop_damage_usd",
        F.col("event_narrative").alias("narrative"),
        "source_url",
    )


def stage_preliminary(raw_preliminary: DataFrame) -> DataFrame:
    """Map raw preliminary reports onto the staged event shape.

    Reports carry UTC time, so wall clock and instant are equal and the
    offset is '+00:00'. Survey, casualty and damage fields are typed NULLs.
    """
    _, utc, _ = split_event_time("valid_at")
    typed_null = {name: dtype for name, dtype in FACT_COLUMNS}
    empty = (
        "end_location", "rating_code", "path_length_miles", "path_width_yards", "end_latitude",
        "end_longitude", "injuries", "fatalities", "property_damage_usd", "crop_damage_usd",
    )
    columns = {
        "event_id": F.col("report_id"),
        "occurred_at": utc,
        "occurred_at_utc": utc,
        "occurred_at_utc_offset": F.lit("+00:00"),
        "state": F.upper("state"),
        "county": F.col("county"),
        "begin_location": F.col("city"),
        "begin_latitude": F.col("latitude"),
        "begin_longitude": F.col("longitude"),
        "narrative": F.col("remark"),
        "source_url": F.col("source_url"),
        **{name: F.lit(None).cast(typed_null[name]) for name in empty},
    }
    return raw_preliminary.where(F.col("report_type") == config.PRELIMINARY_REPORT_TYPE).select(
        *[columns[name].alias(name) for name in STAGED_CONFIRMED_COLUMNS],
        F.col("source").alias("source_attribution"),
        "wfo",
        "fetched_at",
    )


def tag_cohorts(staged: DataFrame, cohorts=config.COHORTS) -> DataFrame:
    """Add one boolean flag per regional cohort; a NULL state gives NULL flags."""
    return staged.withColumns({flag: cohort_flag("state", members) for _, flag, members in cohorts})


def enrich_intensity(staged_confirmed: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach the intensity definition of each confirmed event's normalised rating.

    A left join on the normalised code; every normalised code, 'Unknown'
    included, has a dimension row, so no row is lost or repeated. All seven
    intensity columns, the code itself included, come from the dimension.
    The dimension has a fixed 13 rows, so it is broadcast.
    """
    keyed = staged_confirmed.withColumnRenamed("rating_code", "raw_rating_code").withColumn(
        "rating_key", rating_code("raw_rating_code"),
    )
    dim = F.broadcast(dimension.withColumnRenamed("rating_code", "rating_key"))
    return (
        keyed.join(dim, "rating_key", "left")
        .withColumnRenamed("rating_key", "rating_code")
        .drop("raw_rating_code")
    )


def confirmed_cutoff(staged_confirmed: DataFrame):
    """The newest confirmed UTC instant over every state, as a scalar subquery column."""
    return staged_confirmed.agg(F.max("occurred_at_utc")).scalar()


def admit_after_cutoff(staged_preliminary: DataFrame, staged_confirmed: DataFrame) -> DataFrame:
    """Keep reports strictly later than every confirmed event.

    A report exactly at the cutoff is dropped; with no confirmed time the
    comparison is NULL and nothing is admitted.
    """
    return staged_preliminary.where(F.col("occurred_at_utc") > confirmed_cutoff(staged_confirmed))


def stamp_confirmed(enriched: DataFrame) -> DataFrame:
    """Provenance of confirmed rows, in the fact's column order."""
    return enriched.select(*_fact_select({
        "event_key": F.concat(F.lit(f"{config.CONFIRMED_SYSTEM}:"), F.col("event_id")),
        "record_status": F.lit(config.CONFIRMED_STATUS),
        "source_system": F.lit(config.CONFIRMED_SYSTEM),
        "is_surveyed_track": F.lit(False),
        "source_attribution": F.lit(None).cast("string"),
        "wfo": F.lit(None).cast("string"),
    }))


def stamp_preliminary(admitted: DataFrame) -> DataFrame:
    """Provenance of admitted reports, in the fact's column order."""
    return admitted.select(*_fact_select({
        "event_key": F.concat(F.lit(f"{config.PRELIMINARY_SYSTEM}:"), F.col("event_id")),
        "record_status": F.lit(config.PRELIMINARY_STATUS),
        "source_system": F.lit(config.PRELIMINARY_SYSTEM),
        "is_surveyed_track": F.lit(False),
        "scale_system": F.lit(None).cast("string"),
        "rating_value": F.lit(None).cast("int"),
        "intensity_class": F.lit(config.PRELIMINARY_INTENSITY_CLASS),
        "wind_estimate_low_mph": F.lit(None).cast("int"),
        "wind_estimate_high_mph": F.lit(None).cast("int"),
        "wind_estimate_note": F.lit(config.PRELIMINARY_WIND_NOTE),
    }))


def _fact_select(overrides: dict) -> list:
    return [overrides[name].alias(name) if name in overrides else F.col(name) for name in FACT_COLUMN_NAMES]


def build_event_fact(raw_confirmed: DataFrame, raw_preliminary: DataFrame,
                     dimension: DataFrame) -> DataFrame:
    """The event fact: every confirmed row plus the reports after the cutoff.

    A UNION ALL in the 36 contract columns; nothing is deduplicated.
    """
    confirmed = tag_cohorts(stage_confirmed(raw_confirmed))
    preliminary = tag_cohorts(stage_preliminary(raw_preliminary))
    admitted = admit_after_cutoff(preliminary, confirmed)
    fact = stamp_confirmed(enrich_intensity(confirmed, dimension)).unionByName(stamp_preliminary(admitted))
    return fact.select(*FACT_COLUMN_NAMES)
