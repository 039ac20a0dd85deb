"""Mart jobs: staging, the event fact, rollups, publication shapes and the full build.

Answer-only jobs run the whole chain from the feeds as one lazy plan. Jobs
whose work is to store relations (the fact, the build, the scheduled
refresh) write under a fresh run folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.functions import format_event_time
from eventmarts.operators import conform as C
from eventmarts.operators import rollups as R
from eventmarts.operators.ordering import order_for_publication
from eventmarts.plans import pipeline as P
from eventmarts.plans.build import build_marts
from eventmarts.plans.layers import document_build, materialize_build
from eventmarts.publish.payloads import event_payloads
from eventmarts.publish.release import gated_publish
from eventmarts.sources.intensity import intensity_dimension
from eventmarts.storage import new_run_folder, work_root


def _staged(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    confirmed = P.raw_confirmed(spark, tables_dir)
    preliminary = P.raw_preliminary(spark, tables_dir, confirmed)
    return C.stage_confirmed(confirmed), C.stage_preliminary(preliminary)


def stage_confirmed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, renamed confirmed tornado events."""
    return C.stage_confirmed(P.raw_confirmed(spark, tables_dir))


def stage_preliminary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preliminary reports in the staged event shape."""
    return _staged(spark, tables_dir)[1]


def tag_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort flags of every staged event of both feeds."""
    confirmed, preliminary = _staged(spark, tables_dir)
    both = (
        confirmed.select(F.lit(config.CONFIRMED_SYSTEM).alias("source_system"), "event_id", "state")
        .unionByName(preliminary.select(F.lit(config.PRELIMINARY_SYSTEM).alias("source_system"), "event_id", "state"))
    )
    return C.tag_cohorts(both)


def enrich_intensity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intensity definition of every confirmed event."""
    enriched = C.enrich_intensity(C.stage_confirmed(P.raw_confirmed(spark, tables_dir)), intensity_dimension(spark))
    return enriched.select(
        "event_id", "rating_code", "scale_system", "rating_value", "intensity_class",
        "wind_estimate_low_mph", "wind_estimate_high_mph", "wind_estimate_note",
    )


def admit_after_cutoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged reports strictly later than every confirmed event."""
    confirmed, preliminary = _staged(spark, tables_dir)
    return C.admit_after_cutoff(preliminary, confirmed)


def stamp_provenance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event key, status, system and feed constants of every conformed event."""
    return P.event_fact(spark, tables_dir).select(
        "event_key", "event_id", "record_status", "source_system", "is_surveyed_track", "source_attribution",
        "wfo", "scale_system", "rating_value", "intensity_class", "wind_estimate_note",
    )


def build_event_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the raw tables and the checked fact; return the stored fact."""
    build = build_marts(spark, tables_dir, new_run_folder(spark, "build"))
    if build.tables is None:
        raise ValueError("the fact does not match its contract; nothing was written")
    return build.tables.fact


def fan_out_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event and cohort it belongs to."""
    return R.fan_out_cohorts(P.event_fact(spark, tables_dir))


def annual_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alabama confirmed, preliminary and significant tornadoes per local year."""
    return R.annual_counts(P.event_fact(spark, tables_dir))


def alabama_annual_from_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From both raw feeds: Alabama's confirmed, preliminary and significant tornadoes per year."""
    return R.annual_counts(P.event_fact(spark, tables_dir))


def state_annual_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed, preliminary and significant tornadoes per state and local year."""
    return R.state_annual_counts(P.event_fact(spark, tables_dir))


def county_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alabama counties ranked by confirmed tornadoes."""
    return R.county_impact(P.event_fact(spark, tables_dir))


def monthly_seasonality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tornadoes per cohort and calendar month."""
    return R.monthly_seasonality(P.event_fact(spark, tables_dir))


def event_year_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per local year, newest year first."""
    return R.event_year_index(P.event_fact(spark, tables_dir))


def event_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed coverage end and the preliminary span and count."""
    return R.event_coverage(P.event_fact(spark, tables_dir))


def order_for_publication_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of every event within its local year, newest instant first."""
    return order_for_publication(P.event_fact(spark, tables_dir))


def format_event_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct fact (wall clock, offset) pair rendered as ISO text."""
    pairs = P.event_fact(spark, tables_dir).select("occurred_at", "occurred_at_utc_offset").distinct()
    return pairs.withColumn("text", format_event_time("occurred_at", "occurred_at_utc_offset"))


def event_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published record of every fact event."""
    return event_payloads(P.event_fact(spark, tables_dir))


def build_tested_marts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the build entry point: relations stored and checked, one status row each."""
    build = build_marts(spark, tables_dir, new_run_folder(spark, "build"))
    return build.relations


def materialize_layers_job(spark: SparkSession, tables_dir: str, env: str = "dev") -> DataFrame:
    """Build, then store each relation as a view or table in its environment and layer namespace."""
    folder = new_run_folder(spark, "build")
    build = build_marts(spark, tables_dir, folder, run_checks=False)
    return materialize_build(spark, build, env)


def document_build_job(spark: SparkSession, tables_dir: str, env: str = "dev") -> DataFrame:
    """Build and store every relation, then list all columns with type and description from the catalog."""
    materialize_layers_job(spark, tables_dir, env)
    return document_build(spark, env)


def refresh_event_marts_job(spark: SparkSession, tables_dir: str,
                            params: P.BuildParameters = P.DEFAULTS, publication: str | None = None) -> DataFrame:
    """The scheduled refresh: load both feeds, rebuild, check and publish.

    Every stage rewrites its outputs in full, and publication switches
    versions in one step, so rerunning after a stop at any point gives the
    same tables and output as one uninterrupted run. Releases go to the
    standing `publication` folder (by default under the shared work folder),
    where a refused run leaves the last good version current.
    """
    folder = new_run_folder(spark, "refresh")
    publication = publication or f"{work_root(spark)}/eventmarts/publication"
    build = build_marts(spark, tables_dir, f"{folder}/build", params)
    stages = [
        ("raw_confirmed", build.tables.raw_confirmed.count() if build.tables else 0, "done"),
        ("raw_preliminary", build.tables.raw_preliminary.count() if build.tables else 0, "done"),
    ]
    counts = {r["relation"]: r["row_count"] for r in build.relations.collect()}  # seven rows
    stages += [(name, counts[name], "done") for name in ("fact", "annual", "county", "seasonality")]
    if build.tables is None:
        stages += [("checks", 1, "fail"), ("publication", 0, "refused")]
    else:
        failing = build.quality_report.where(F.col("status") != "pass").count()
        stages.append(("checks", failing, "pass" if failing == 0 else "fail"))
        release = gated_publish(build.tables.fact, build.quality_report, publication,
                                params.max_bytes, params.generated_at).collect()[0]
        stages.append(("publication", release["event_count"], release["status"]))
    return spark.createDataFrame(stages, "stage string, row_count bigint, status string")
