"""The build: raw tables, dimension, fact and rollups written once, then checked.

Each relation is written in full and read back, so later steps (rollups,
checks, publication) scan compact Parquet instead of re-deriving the fact,
and a rerun after a failure rewrites the same relations from scratch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts.operators.conform import build_event_fact
from eventmarts.operators.rollups import annual_counts, county_impact, monthly_seasonality
from eventmarts.plans.layers import store_views
from eventmarts.plans.pipeline import DEFAULTS, BuildParameters, raw_confirmed, raw_preliminary
from eventmarts.quality.checks import enforce_contract
from eventmarts.quality.report import BuildTables, fused_quality_report
from eventmarts.schemas import FACT_COLUMN_NAMES, RAW_CONFIRMED_COLUMNS
from eventmarts.sources.confirmed import write_raw_confirmed
from eventmarts.sources.intensity import intensity_dimension

BUILD_STATUS_SCHEMA = "relation string, materialization string, row_count bigint, status string"


@dataclass
class Build:
    """Where a build wrote its relations, and what it found."""

    folder: str
    tables: BuildTables | None
    contract_violations: DataFrame
    quality_report: DataFrame | None
    relations: DataFrame


def write_fact(fact: DataFrame, path: str) -> None:
    """Store the fact partitioned by local year, replacing any previous fact.

    Rows are range-partitioned on (year, event_key) first, so a large year
    is written by several tasks and each task writes few year folders.
    """
    (
        fact.withColumn("year", F.year("occurred_at"))
        .repartitionByRange("year", "event_key")
        .write.mode("overwrite").partitionBy("year").parquet(path)
    )


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact in contract columns (the year folder is only a partition key)."""
    return spark.read.parquet(path).select(*FACT_COLUMN_NAMES)


def write_raw_tables(spark: SparkSession, tables_dir: str, folder: str,
                     params: BuildParameters = DEFAULTS) -> tuple[DataFrame, DataFrame]:
    """Write the raw confirmed and raw preliminary tables and read them back.

    The preliminary extract starts after the high-water mark of the stored
    confirmed table, so it is computed from compact Parquet.
    """
    write_raw_confirmed(raw_confirmed(spark, tables_dir, params, provenance=True),
                        f"{folder}/raw_confirmed")
    confirmed = spark.read.parquet(f"{folder}/raw_confirmed")
    raw_preliminary(spark, tables_dir, confirmed, params).write.mode("overwrite").parquet(f"{folder}/raw_preliminary")
    preliminary = spark.read.parquet(f"{folder}/raw_preliminary")
    return confirmed, preliminary


def stored_fact(spark: SparkSession, tables_dir: str, folder: str,
                params: BuildParameters = DEFAULTS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Raw confirmed, raw preliminary and fact, each derived once and read back, for jobs that read them repeatedly."""
    confirmed, preliminary = write_raw_tables(spark, tables_dir, folder, params)
    write_fact(build_event_fact(confirmed.select(*RAW_CONFIRMED_COLUMNS), preliminary, intensity_dimension(spark)),
               f"{folder}/fact")
    return confirmed, preliminary, read_fact(spark, f"{folder}/fact")


def build_marts(spark: SparkSession, tables_dir: str, folder: str, params: BuildParameters = DEFAULTS,
                run_checks: bool = True) -> Build:
    """Build every relation into `folder` and check it.

    Order: raw tables, staged views over them, intensity dimension, fact (its columns and types are
    checked before it is written; a mismatch stops the build and skips the
    rollups), annual, county and seasonality rollups, then the fused quality
    report, stored with the build.
    """
    confirmed, preliminary = write_raw_tables(spark, tables_dir, folder, params)
    staged_c, staged_p = store_views(confirmed, preliminary, folder, params.env)
    intensity_dimension(spark).write.mode("overwrite").parquet(f"{folder}/dim_intensities")
    dimension = spark.read.parquet(f"{folder}/dim_intensities")

    fact = build_event_fact(confirmed.select(*RAW_CONFIRMED_COLUMNS), preliminary, dimension)
    violations = enforce_contract(spark, fact.schema)
    contract_ok = violations.isEmpty()
    counts = [
        ("stg_confirmed", "view", staged_c.count(), "success"),
        ("stg_preliminary", "view", staged_p.count(), "success"),
        ("dim_intensities", "table", dimension.count(), "success"),
    ]
    if not contract_ok:
        counts += [("fact", "table", 0, "error")] + [(r, "table", 0, "skipped")
                                                      for r in ("annual", "county", "seasonality")]
        relations = spark.createDataFrame(counts, BUILD_STATUS_SCHEMA)
        return Build(folder, None, violations, None, relations)

    write_fact(fact, f"{folder}/fact")
    fact = read_fact(spark, f"{folder}/fact")
    rollups = {
        "annual": annual_counts(fact),
        "county": county_impact(fact),
        "seasonality": monthly_seasonality(fact),
    }
    stored = {}
    for name, df in rollups.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        stored[name] = spark.read.parquet(f"{folder}/{name}")
    counts.append(("fact", "table", fact.count(), "success"))
    counts += [(name, "table", stored[name].count(), "success") for name in rollups]
    tables = BuildTables(
        raw_confirmed=confirmed, raw_preliminary=preliminary, stage_confirmed=staged_c,
        stage_preliminary=staged_p, dimension=dimension, fact=fact, annual=stored["annual"],
        county=stored["county"], seasonality=stored["seasonality"],
    )
    report = None
    if run_checks:
        fused_quality_report(spark, tables).write.mode("overwrite").parquet(f"{folder}/quality_report")
        report = spark.read.parquet(f"{folder}/quality_report")
    relations = spark.createDataFrame(counts, BUILD_STATUS_SCHEMA)
    return Build(folder, tables, violations, report, relations)
