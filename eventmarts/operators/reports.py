"""What becomes of preliminary reports: corrected versions, and confirmation by the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts.functions import as_double, blank_to_null, instant_micros, strip
from eventmarts.sources.preliminary import ARRIVAL_ORDER


def _place(column: str) -> Column:
    """Text compared without case and surrounding white space; empty text is NULL."""
    return F.upper(blank_to_null(strip(column)))


def consolidate_reports(lines: DataFrame) -> DataFrame:
    """One row per report, with the report_ids that later versions of it replace.

    `lines` has one row per report_id with its `valid_utc`. Lines of the same
    time, office, place and coordinates are versions of one report; the last to
    arrive speaks for it. Only identities are gathered, and a report has few.
    """
    latest = F.max_by(F.struct("report_id", "valid_utc", "remark"), F.struct(*ARRIVAL_ORDER)).alias("latest")
    places = [_place(c).alias(f"_{c}") for c in ("wfo", "state", "county", "city")]
    versions = lines.groupBy(
        "valid_utc", *places, as_double("lat").alias("_lat"), as_double("lon").alias("_lon"),
    ).agg(latest, F.collect_list("report_id").alias("ids"))
    return versions.select(
        "latest.report_id", "latest.valid_utc", "latest.remark",
        F.array_sort(F.array_remove("ids", F.col("latest.report_id"))).alias("superseded_ids"))


def verify_preliminary_reports(lines: DataFrame, fact: DataFrame, hours: int = 24) -> DataFrame:
    """Whether a confirmed tornado bears out each report: report_id, verdict, event_key, seconds_apart.

    A tornado fits when state and county agree and at most `hours` lie between
    the two; the nearest one counts. Both sides are joined on the place and the
    period of that length, each report looking into the periods beside its own,
    so a busy county is spread over time.
    """
    limit = hours * 3_600_000_000
    confirmed = fact.where("record_status = 'confirmed' and occurred_at_utc is not null")
    newest = confirmed.agg(F.max("occurred_at_utc")).scalar()
    tornadoes = confirmed.select(
        _place("state").alias("state"), _place("county").alias("county"), "event_key",
        instant_micros("occurred_at_utc").alias("then")).withColumn("period", F.floor(F.col("then") / limit))
    reports = lines.select(
        "report_id", "valid_utc", _place("state").alias("state"), _place("county").alias("county"),
        instant_micros("valid_utc").alias("at")).withColumn("own", F.floor(F.col("at") / limit))
    apart = F.abs(F.col("at") - F.col("then"))
    nearest = (
        reports.withColumn("period", F.explode(F.sequence(F.col("own") - 1, F.col("own") + 1)))
        .join(tornadoes, ["state", "county", "period"]).where(apart <= limit)
        .groupBy("report_id").agg(F.min(F.struct(apart.alias("apart"), "event_key")).alias("nearest"))
    )
    verdict = F.when(F.col("nearest").isNotNull(), F.lit("confirmed")).when(
        newest.isNull() | (F.col("valid_utc") > newest), F.lit("pending")).otherwise(F.lit("unconfirmed"))
    return reports.join(nearest, "report_id", "left").select(
        "report_id", verdict.alias("verdict"), F.col("nearest.event_key").alias("event_key"),
        F.floor(F.col("nearest.apart") / 1_000_000).cast("long").alias("seconds_apart"))
