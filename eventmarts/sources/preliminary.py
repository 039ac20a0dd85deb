"""Preliminary tornado reports: scope, identity, deduplication, extraction and the raw table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.functions import (
    as_double,
    blank_to_null,
    instant_micros,
    report_id,
    split_event_time,
    utc_iso_text,
    with_utc_instant,
)
from eventmarts.schemas import REPORT_LINE_COLUMNS

ARRIVAL_ORDER = ("landed_at", "file_name", "line_number")


def filter_preliminary_scope(lines: DataFrame, report_type: str = config.PRELIMINARY_REPORT_TYPE,
                             states: tuple[str, ...] = config.SCOPE_STATES,
                             keep_time: bool = False) -> DataFrame:
    """Keep tornado report lines with a readable time in the in-scope states.

    The type is upper-cased but not trimmed, so ' TORNADO' is another type.
    With `keep_time` the parsed UTC time is kept as `valid_utc`.
    """
    timed = with_utc_instant(lines, "valid", "valid_utc")
    kept = timed.where(
        (F.upper("typetext") == report_type)
        & F.col("valid_utc").isNotNull()
        & F.upper("state").isin(*states)
    )
    return kept if keep_time else kept.drop("valid_utc")


def with_report_ids(lines: DataFrame) -> DataFrame:
    """Add `report_id`, the content hash of a line's raw identity fields."""
    return lines.withColumn("report_id", report_id())


def dedup_reports(lines: DataFrame) -> DataFrame:
    """One line per report_id: the one that arrived last (landed_at, file_name, line_number).

    The lines are shuffled by report_id, a uniform hash, and reduced with a
    max over a struct that leads with the arrival order, so partial results
    are combined before the shuffle and no group is ever collected. A file
    name and line number identify a line, so the winner is unique and the
    result does not depend on partitioning or input order.
    """
    payload = [c for c in lines.columns if c not in ARRIVAL_ORDER and c != "report_id"]
    latest = F.max(F.struct(*ARRIVAL_ORDER, *payload)).alias("latest")
    return (
        lines.groupBy("report_id").agg(latest)
        .select("report_id", *[F.col(f"latest.{c}").alias(c) for c in ARRIVAL_ORDER + tuple(payload)])
    )


def high_water_mark_value(raw_confirmed: DataFrame) -> str | None:
    """The greatest UTC instant of the raw confirmed table as text, or None when there is none.

    One aggregate over the (compact, in-scope) raw table; the single value
    then enters later plans as a literal instead of a subquery evaluated
    wherever it is referenced.
    """
    _, utc, _ = split_event_time("occurred_at")
    return raw_confirmed.select(utc.alias("utc")).agg(F.max("utc").cast("string").alias("m")).first()["m"]


def _parse_start(start: str) -> datetime:
    try:
        return datetime.fromisoformat(start.replace("Z", "+00:00"))
    except ValueError as error:
        raise ValueError(f"unreadable start {start!r}") from error


def utc_literal(value: str) -> Column:
    moment = _parse_start(value)
    if moment.tzinfo is not None:
        moment = (moment - moment.utcoffset()).replace(tzinfo=None)
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def incremental_report_extract(scoped_lines: DataFrame, raw_confirmed: DataFrame,
                               start: str | None = None, end: str = config.EXTRACT_END,
                               slice_days: int = config.REPORT_SLICE_DAYS,
                               as_of_year: int = config.AS_OF_YEAR) -> DataFrame:
    """Report lines after the confirmed high-water mark, numbered in fixed-length slices.

    Without `start` the range begins one second after the newest confirmed
    UTC instant, or on 1 January of `as_of_year` when there is none. Lines
    with start <= t < end are kept; `slice_number` counts whole slices of
    `slice_days` days from the start. The mark is read first with one small
    aggregate, so extraction is a filter on the report scan with literal
    bounds and no join or shuffle.
    Input lines must carry `valid_utc` (filter_preliminary_scope with
    keep_time). An unreadable explicit start is an error.
    """
    if start is None:
        mark = high_water_mark_value(raw_confirmed)
        if mark is None:
            begin = F.lit(f"{as_of_year}-01-01 00:00:00").cast("timestamp_ntz")
        else:
            begin = F.lit(mark).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(1))
    else:
        begin = utc_literal(start)
    finish = utc_literal(end)
    slice_micros = slice_days * 86_400_000_000
    t = F.col("valid_utc")
    return (
        scoped_lines.where((t >= begin) & (t < finish))
        .withColumn(
            "slice_number",
            F.floor((instant_micros(t) - instant_micros(begin)) / F.lit(slice_micros)).cast("int"),
        )
    )


def load_raw_preliminary(extracted_lines: DataFrame,
                         fetched_at: str = config.FETCHED_AT) -> DataFrame:
    """Rows of the raw preliminary table: one per report, the last arrival winning.

    Identity is hashed from the raw text before any cleaning. Empty text is
    NULL; type and state are upper-cased ('' when missing); coordinates are
    read leniently; the qualifier falls back to the older `qualify` column.
    `fetched_at` is the load time, passed in so the job never reads a clock.
    """
    latest = dedup_reports(with_report_ids(extracted_lines))
    text = {c: blank_to_null(c) for c in REPORT_LINE_COLUMNS if c not in ("line_number", "landed_at")}
    return latest.select(
        "report_id",
        utc_iso_text("valid_utc").alias("valid_at"),
        F.coalesce(F.upper(text["typetext"]), F.lit("")).alias("report_type"),
        F.coalesce(F.upper(text["state"]), F.lit("")).alias("state"),
        text["county"].alias("county"),
        text["city"].alias("city"),
        text["source"].alias("source"),
        text["remark"].alias("remark"),
        as_double("lat").alias("latitude"),
        as_double("lon").alias("longitude"),
        text["wfo"].alias("wfo"),
        text["mag"].alias("magnitude"),
        F.coalesce(text["qualifier"], text["qualify"]).alias("magnitude_qualifier"),
        F.lit(config.PRELIMINARY_SOURCE_URL).alias("source_url"),
        F.lit(fetched_at).cast("timestamp_ntz").alias("fetched_at"),
    )
