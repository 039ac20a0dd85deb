"""Quality-check jobs over a build computed from the feeds.

Each job returns the violating rows; an empty result passes. Checks of one
relation derive it in one lazy plan; those of several read stored raw tables
and a stored fact. The fused report runs every check over a stored build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts.operators import conform as C
from eventmarts.operators import rollups as R
from eventmarts.plans import pipeline as P
from eventmarts.plans.build import build_marts, stored_fact
from eventmarts.publish.payloads import event_payloads
from eventmarts.quality import checks as Q
from eventmarts.quality.report import BuildTables, declared_checks
from eventmarts.sources.intensity import intensity_dimension
from eventmarts.storage import new_run_folder


def checked_tables(spark: SparkSession, tables_dir: str, params: P.BuildParameters = P.DEFAULTS) -> BuildTables:
    """Every relation of a build: raw tables and fact stored once, the others as lazy DataFrames over them."""
    confirmed, preliminary, fact = stored_fact(spark, tables_dir, new_run_folder(spark, "checks"), params)
    return BuildTables(
        raw_confirmed=confirmed, raw_preliminary=preliminary, stage_confirmed=C.stage_confirmed(confirmed),
        stage_preliminary=C.stage_preliminary(preliminary), dimension=intensity_dimension(spark), fact=fact,
        annual=R.annual_counts(fact), county=R.county_impact(fact), seasonality=R.monthly_seasonality(fact),
    )


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in the declared not-null columns of the fact and both staged tables."""
    return declared_checks(spark, checked_tables(spark, tables_dir))["check_not_null"]


def check_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values in the declared unique columns."""
    return declared_checks(spark, checked_tables(spark, tables_dir))["check_unique"]


def check_accepted_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the declared value lists."""
    return declared_checks(spark, checked_tables(spark, tables_dir))["check_accepted_values"]


def check_non_negative_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative casualty counts and rollup measures."""
    return declared_checks(spark, checked_tables(spark, tables_dir))["check_non_negative"]


def check_grain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated state and county keys in the county rollup."""
    return Q.check_grain(R.county_impact(P.event_fact(spark, tables_dir)))


def check_event_domains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact events outside their state, offset, coordinate or provenance domains."""
    return Q.check_event_domains(P.event_fact(spark, tables_dir))


def check_month_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonality rows with a month number outside 1 to 12."""
    return Q.check_month_range(R.monthly_seasonality(P.event_fact(spark, tables_dir)))


def check_cutoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preliminary fact rows at or before the newest confirmed instant."""
    return Q.check_cutoff(P.event_fact(spark, tables_dir))


def check_fields_unset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preliminary fact rows carrying survey, casualty or damage fields."""
    return Q.check_fields_unset(P.event_fact(spark, tables_dir))


def reconcile_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years where the annual rollup and a recomputation from the fact disagree."""
    *_, fact = stored_fact(spark, tables_dir, new_run_folder(spark, "checks"))
    return Q.reconcile_counts(R.annual_counts(fact), fact)


def check_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age grade of the newest preliminary load."""
    confirmed = P.raw_confirmed(spark, tables_dir)
    return Q.check_freshness(P.raw_preliminary(spark, tables_dir, confirmed))


def enforce_contract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the built fact that differ from the contract."""
    return Q.enforce_contract(spark, P.event_fact(spark, tables_dir).schema)


def check_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published records that break the source semantics."""
    return Q.check_payloads(event_payloads(P.event_fact(spark, tables_dir)))


def fused_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store every relation, then report violation counts per declared check."""
    build = build_marts(spark, tables_dir, new_run_folder(spark, "build"))
    if build.quality_report is None:
        raise ValueError("the fact does not match its contract; see enforce_contract")
    return build.quality_report.select("check_name", "violation_count", F.col("status"))
