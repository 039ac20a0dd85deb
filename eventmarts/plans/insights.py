"""Jobs on landed rating definitions, report and event versions, verification, outbreaks and places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.functions import as_int
from eventmarts.operators import history, outbreaks, proximity, reports
from eventmarts.operators.conform import confirmed_cutoff, stage_confirmed
from eventmarts.plans import pipeline as P
from eventmarts.plans.build import stored_fact
from eventmarts.quality import accounting
from eventmarts.quality import checks as Q
from eventmarts.sources.confirmed import load_raw_confirmed
from eventmarts.sources.intensity import intensity_dimension
from eventmarts.sources.preliminary import dedup_reports, filter_preliminary_scope, with_report_ids
from eventmarts.storage import new_run_folder, read_table

NUMBERS = ("rating_value", "wind_estimate_low_mph", "wind_estimate_high_mph")


def _seed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rating definitions with their numbers read."""
    return read_table(spark, tables_dir, "intensity_seeds").withColumns({c: as_int(c) for c in NUMBERS})


def intensity_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating definitions, and how many landed seed files agree with each."""
    same = ("rating_code", "scale_system", "intensity_class", "rating_value")
    rows = intensity_dimension(spark)
    seeds = _seed_lines(spark, tables_dir).select("seed_id", *[F.col(c).alias(f"_{c}") for c in same])
    matches = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]
    agreeing = (
        seeds.join(F.broadcast(rows.select(*same)), matches).groupBy("rating_code")
        .agg(F.countDistinct("seed_id").alias("agreeing_seeds"))
    )
    return rows.join(agreeing, "rating_code", "left").select(
        *rows.columns, F.coalesce("agreeing_seeds", F.lit(0)).cast("long").alias("agreeing_seeds"))


def check_intensity_definitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of landed seed files with an impossible rating value or wind range."""
    return Q.check_intensity_definitions(_seed_lines(spark, tables_dir), ("line_id", "seed_id"))


def check_dimension_complete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating codes that a landed seed file fails to define."""
    seeds = read_table(spark, tables_dir, "intensity_seeds").select("seed_id", "rating_code")
    expected = F.explode(F.array(*map(F.lit, (*config.RATING_CODES, config.UNKNOWN_RATING)))).alias("rating_code")
    return seeds.select("seed_id").distinct().select("seed_id", expected).join(seeds, ["seed_id", "rating_code"], "left_anti")


def _latest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = with_report_ids(filter_preliminary_scope(P.reports(spark, tables_dir), keep_time=True))
    return dedup_reports(lines)


def consolidate_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected and respelled copies of a report merged into its latest version."""
    return reports.consolidate_reports(_latest_reports(spark, tables_dir))


def verify_preliminary_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which preliminary reports the confirmed archive bears out."""
    return reports.verify_preliminary_reports(_latest_reports(spark, tables_dir), P.event_fact(spark, tables_dir))


def tornado_outbreaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbreaks of confirmed tornadoes in each regional cohort."""
    return outbreaks.tornado_outbreaks(P.event_fact(spark, tables_dir))


def confirmed_event_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each confirmed tornado, with the archive revisions it was valid for."""
    details = P.details(spark, tables_dir)
    rows = load_raw_confirmed(details, newest_only=False, provenance=True)
    return history.event_versions(rows, history.archive_revisions(details))


def account_for_feed_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file of both feeds: how many rows reached the fact, and why the others did not."""
    confirmed = P.raw_confirmed(spark, tables_dir)
    admitted = P.extracted_reports(spark, tables_dir, confirmed).where(
        F.col("valid_utc") > confirmed_cutoff(stage_confirmed(confirmed)))
    feeds = {
        "storm_details": accounting.account_for_details(P.details(spark, tables_dir)),
        "storm_reports": accounting.account_for_reports(P.reports(spark, tables_dir), admitted),
    }
    return Q.union_all([counts.select(F.lit(feed).alias("feed"), *counts.columns) for feed, counts in feeds.items()])


def tornado_day_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with a confirmed tornado within 25 miles of every grid point."""
    return proximity.tornado_day_map(P.event_fact(spark, tables_dir))


def nearest_past_tornadoes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five confirmed tornadoes that began nearest to each current preliminary report."""
    *_, fact = stored_fact(spark, tables_dir, new_run_folder(spark, "nearest"))
    return proximity.nearest_past_tornadoes(fact)
