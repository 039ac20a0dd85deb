"""The build chain from the two feeds to the event fact, as lazy DataFrames.

Nothing here writes. Jobs that must store their results (raw tables, fact,
rollups) call these and write; queries that only need an answer let Spark
run the whole chain as one plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventmarts import config
from eventmarts.operators.conform import build_event_fact
from eventmarts.sources.confirmed import load_raw_confirmed
from eventmarts.sources.intensity import intensity_dimension
from eventmarts.sources.preliminary import (
    filter_preliminary_scope,
    incremental_report_extract,
    load_raw_preliminary,
)
from eventmarts.storage import read_table


@dataclass(frozen=True)
class BuildParameters:
    """Run parameters. Clocks are parameters so a rerun reproduces a run exactly."""

    as_of_year: int = config.AS_OF_YEAR
    extract_start: str | None = None
    extract_end: str = config.EXTRACT_END
    fetched_at: str = config.FETCHED_AT
    generated_at: str = config.GENERATED_AT
    max_bytes: int | None = config.MAX_SHARD_BYTES
    env: str = "dev"


DEFAULTS = BuildParameters()


def details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "storm_details")


def reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "storm_reports")


def raw_confirmed(spark: SparkSession, tables_dir: str, params: BuildParameters = DEFAULTS,
                  provenance: bool = False) -> DataFrame:
    """The raw confirmed rows, as a lazy plan.

    The fact reads them three times (rows, extraction high-water mark and
    admission cutoff). Each reader scans only the tornado rows and only the
    columns it needs, so an answer never pays for narratives it does not show.
    """
    return load_raw_confirmed(details(spark, tables_dir), params.as_of_year, provenance=provenance)


def extracted_reports(spark: SparkSession, tables_dir: str, confirmed: DataFrame,
                      params: BuildParameters = DEFAULTS) -> DataFrame:
    scoped = filter_preliminary_scope(reports(spark, tables_dir), keep_time=True)
    return incremental_report_extract(
        scoped, confirmed, start=params.extract_start, end=params.extract_end,
        as_of_year=params.as_of_year,
    )


def raw_preliminary(spark: SparkSession, tables_dir: str, confirmed: DataFrame,
                    params: BuildParameters = DEFAULTS) -> DataFrame:
    return load_raw_preliminary(extracted_reports(spark, tables_dir, confirmed, params), params.fetched_at)


def event_fact(spark: SparkSession, tables_dir: str, params: BuildParameters = DEFAULTS) -> DataFrame:
    """The event fact computed from the feeds in one lazy plan."""
    confirmed = raw_confirmed(spark, tables_dir, params)
    preliminary = raw_preliminary(spark, tables_dir, confirmed, params)
    return build_event_fact(confirmed, preliminary, intensity_dimension(spark))
