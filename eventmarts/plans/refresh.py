"""Scheduled refreshes over standing tables, and what changed between two of them.

A refresh sees only what had arrived by its time and replaces the raw confirmed
table, the raw preliminary table and the event fact, in this order. Run again,
or after a stop, it gives the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.operators.conform import build_event_fact
from eventmarts.operators.releases import release_changes
from eventmarts.plans import pipeline as P
from eventmarts.schemas import FACT_SCHEMA, RAW_CONFIRMED_SCHEMA, RAW_PRELIMINARY_SCHEMA
from eventmarts.sources.archive import revision_of
from eventmarts.sources.confirmed import load_raw_confirmed
from eventmarts.sources.intensity import intensity_dimension
from eventmarts.sources.preliminary import filter_preliminary_scope, incremental_report_extract, load_raw_preliminary
from eventmarts.standing import StandingTable
from eventmarts.storage import new_run_folder

#: The first day of each month from February 2026 to January 2027.
REFRESH_TIMES = tuple(f"{2026 + month // 12}-{month % 12 + 1:02d}-01T00:00:00" for month in range(1, 13))

REFRESH_SCHEMA = ("refresh_at timestamp_ntz, confirmed_rows bigint, preliminary_rows bigint, fact_rows bigint, "
                  "admitted_reports bigint, confirmed_through timestamp_ntz")


@dataclass
class StandingMarts:
    """The three tables that every refresh replaces."""

    raw_confirmed: StandingTable
    raw_preliminary: StandingTable
    fact: StandingTable

    @classmethod
    def under(cls, spark: SparkSession, folder: str) -> StandingMarts:
        return cls(
            StandingTable(spark, f"{folder}/raw_confirmed", RAW_CONFIRMED_SCHEMA, ("data_year",)),
            StandingTable(spark, f"{folder}/raw_preliminary", RAW_PRELIMINARY_SCHEMA),
            StandingTable(spark, f"{folder}/fact", FACT_SCHEMA),
        )


def refresh(marts: StandingMarts, details: DataFrame, reports: DataFrame, at: str,
            as_of_year: int = config.AS_OF_YEAR) -> str:
    """Bring the standing tables to what had arrived before `at`; returns the fact's generation.

    Of `details` count the archive files of an earlier day's revision, of
    `reports` the lines that landed earlier. Data years without a file are absent.
    """
    arrived = details.where(revision_of("file_name") < at[:10].replace("-", ""))
    marts.raw_confirmed.replace(load_raw_confirmed(arrived, as_of_year, provenance=True))
    confirmed = marts.raw_confirmed.read()
    landed = reports.where(F.col("landed_at") < F.lit(at).cast("timestamp_ntz"))
    extracted = incremental_report_extract(
        filter_preliminary_scope(landed, keep_time=True), confirmed, end=at, as_of_year=as_of_year)
    marts.raw_preliminary.replace(load_raw_preliminary(extracted, at))
    return marts.fact.replace(build_event_fact(
        confirmed, marts.raw_preliminary.read(), intensity_dimension(details.sparkSession)))


def replay_refreshes(marts: StandingMarts, details: DataFrame, reports: DataFrame,
                     times: tuple[str, ...] = REFRESH_TIMES) -> DataFrame:
    """Catch up missed refreshes in order; one row per refresh with the size of each table after it."""
    status = F.col("record_status")
    rows = []
    for at in sorted(times):
        refresh(marts, details, reports, at)
        fact = marts.fact.read().agg(
            F.count("*"), F.count_if(status == config.PRELIMINARY_STATUS),
            F.max(F.when(status == config.CONFIRMED_STATUS, F.col("occurred_at_utc")))).first()
        rows.append((at, marts.raw_confirmed.read().count(), marts.raw_preliminary.read().count(), *fact))
    spark = details.sparkSession
    text = spark.createDataFrame(rows, REFRESH_SCHEMA.replace("refresh_at timestamp_ntz", "refresh_at string"))
    return text.withColumn("refresh_at", F.col("refresh_at").cast("timestamp_ntz"))


def replay_refreshes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve monthly refreshes over one standing set of tables."""
    marts = StandingMarts.under(spark, new_run_folder(spark, "standing"))
    return replay_refreshes(marts, P.details(spark, tables_dir), P.reports(spark, tables_dir))


def release_changes_job(spark: SparkSession, tables_dir: str, earlier: str = REFRESH_TIMES[0],
                        later: str = REFRESH_TIMES[-1]) -> DataFrame:
    """Events added, withdrawn or revised between the facts of two refreshes."""
    marts = StandingMarts.under(spark, new_run_folder(spark, "standing"))
    details, reports = P.details(spark, tables_dir), P.reports(spark, tables_dir)
    before, after = (refresh(marts, details, reports, at) for at in (earlier, later))
    return release_changes(marts.fact.read(before), marts.fact.read(after))
