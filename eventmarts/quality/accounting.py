"""What became of every landed row of both feeds: how many reached the fact, and why the others did not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.functions import blank_to_null, state_code, with_utc_instant
from eventmarts.sources.archive import newest_files
from eventmarts.sources.preliminary import ARRIVAL_ORDER, with_report_ids


def _first_failure(rules: list[tuple[str, Column]], passed: str) -> Column:
    """The name of the first rule that is not true, else `passed`."""
    failures = [F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules]
    return F.coalesce(*failures, F.lit(passed))


def account_for_details(details: DataFrame) -> DataFrame:
    """(file_name, outcome, row_count) of the confirmed archive: old_revision, type, state or fact."""
    newest = F.broadcast(newest_files(details).select("file_name", F.lit(True).alias("newest")))  # one row per data year
    outcome = _first_failure([
        ("old_revision", F.col("newest")),
        ("type", F.col("event_type") == config.CONFIRMED_EVENT_TYPE),
        ("state", state_code(blank_to_null("state")).isin(*config.SCOPE_STATES)),
    ], "fact")
    return (
        details.select("file_name", "event_type", "state").join(newest, "file_name", "left")
        .groupBy("file_name", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("row_count"))
    )


def account_for_reports(lines: DataFrame, admitted: DataFrame) -> DataFrame:
    """(file_name, outcome, row_count) of the report feed: type, time, state, period, repeat or fact.

    `admitted` are the lines in scope that fall into the extracted and admitted
    period. Each later step moves its lines from one outcome to the next, so only
    counts per file meet, and a report that landed very often is never gathered.
    """
    outcome = _first_failure([
        ("type", F.upper("typetext") == config.PRELIMINARY_REPORT_TYPE),
        ("time", F.col("valid_utc").isNotNull()),
        ("state", F.upper("state").isin(*config.SCOPE_STATES)),
    ], "period")
    latest = with_report_ids(admitted).groupBy("report_id").agg(F.max(F.struct(*ARRIVAL_ORDER)).alias("latest"))

    def moved(files: DataFrame, before: str, after: str) -> DataFrame:
        counts = files.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
        steps = F.array(F.struct(F.lit(before).alias("outcome"), (-F.col("n")).alias("row_count")),
                        F.struct(F.lit(after).alias("outcome"), F.col("n").alias("row_count")))
        return counts.select("file_name", F.inline(steps))

    graded = with_utc_instant(lines, "valid", "valid_utc").groupBy("file_name", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return (
        graded.unionByName(moved(admitted, "period", "repeat"))
        .unionByName(moved(latest.select("latest.file_name"), "repeat", "fact"))
        .groupBy("file_name", "outcome").agg(F.sum("row_count").alias("row_count")).where("row_count > 0")
    )
