"""The fused quality report: every declared check of a build in one job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.quality import checks as Q

FACT_NOT_NULL = ("event_key", "event_id", "occurred_at", "occurred_at_utc", "occurred_at_utc_offset", "state")
STAGED_NOT_NULL = ("event_id", "occurred_at", "occurred_at_utc", "occurred_at_utc_offset", "state")

CHECK_NAMES = (
    "check_not_null", "check_unique", "check_accepted_values", "check_non_negative", "check_grain",
    "check_event_domains", "check_intensity_definitions", "check_dimension_complete", "check_month_range",
    "check_cutoff", "check_fields_unset", "reconcile_counts", "enforce_contract", "check_payloads",
)


@dataclass
class BuildTables:
    """The relations one build produces, as the checks read them."""

    raw_confirmed: DataFrame
    raw_preliminary: DataFrame
    stage_confirmed: DataFrame
    stage_preliminary: DataFrame
    dimension: DataFrame
    fact: DataFrame
    annual: DataFrame
    county: DataFrame
    seasonality: DataFrame


def fact_row_counts(fact: DataFrame) -> DataFrame:
    """(check_name, n): violations of every rule about single fact rows, all counted in one pass."""
    newest = F.max(F.when(F.col("record_status") == config.CONFIRMED_STATUS, F.col("occurred_at_utc")))
    cutoff = fact.agg(newest).scalar()
    early = (F.col("record_status") == config.PRELIMINARY_STATUS) & (F.col("occurred_at_utc") <= cutoff)
    rules = {
        "check_not_null": Q.null_rules(FACT_NOT_NULL),
        "check_non_negative": Q.negative_rules(("injuries", "fatalities")),
        "check_event_domains": Q.domain_rules(),
        "check_cutoff": [("early", early)],
        "check_fields_unset": Q.set_field_rules(),
        "check_payloads": Q.payload_rules("event_id", "event_key", "record_status", "source_system", "is_surveyed_track"),
    }
    counts = fact.agg(*[Q.violations(r).alias(name) for name, r in rules.items()])
    return counts.unpivot([], list(rules), "check_name", "n")


def declared_checks(spark: SparkSession, t: BuildTables, fact_rows: bool = True) -> dict[str, DataFrame]:
    """Checks over several relations, groups or a schema, by name, as lazy DataFrames of violations.

    Without `fact_rows` they leave out single fact rows, which fact_row_counts covers.
    """
    measures = Q.MEASURES
    return {
        "check_not_null": Q.check_not_null({
            **({"fact": (t.fact, FACT_NOT_NULL)} if fact_rows else {}),
            "stage_confirmed": (t.stage_confirmed, STAGED_NOT_NULL),
            "stage_preliminary": (t.stage_preliminary, STAGED_NOT_NULL),
        }),
        "check_unique": Q.check_unique([
            ("raw_confirmed", "event_id", t.raw_confirmed),
            ("raw_preliminary", "report_id", t.raw_preliminary),
            ("stage_confirmed", "event_id", t.stage_confirmed),
            ("stage_preliminary", "event_id", t.stage_preliminary),
            ("dimension", "rating_code", t.dimension),
            ("fact", "event_key", t.fact),
            ("annual", "year", t.annual),
        ]),
        "check_accepted_values": Q.check_accepted_values([
            ("raw_confirmed", "event_type", t.raw_confirmed, (config.CONFIRMED_EVENT_TYPE,)),
            ("raw_preliminary", "report_type", t.raw_preliminary, (config.PRELIMINARY_REPORT_TYPE,)),
            ("dimension", "scale_system", t.dimension, ("F", "EF", config.UNKNOWN_RATING)),
            ("fact", "record_status", t.fact, (config.CONFIRMED_STATUS, config.PRELIMINARY_STATUS)),
            ("fact", "source_system", t.fact, (config.CONFIRMED_SYSTEM, config.PRELIMINARY_SYSTEM)),
            ("seasonality", "region", t.seasonality, tuple(name for name, _, _ in config.COHORTS)),
        ]),
        "check_non_negative": Q.check_non_negative([
            *([("fact", t.fact, F.col("event_key"), ("injuries", "fatalities"))] if fact_rows else []),
            ("annual", t.annual, F.col("year").cast("string"), measures),
            ("county", t.county, F.concat_ws("|", "state", "county"), measures + ("injuries",)),
            ("seasonality", t.seasonality, F.concat_ws("|", "region", "month_number"), measures),
        ]),
        "check_grain": Q.check_grain(t.county),
        "check_intensity_definitions": Q.check_intensity_definitions(t.dimension),
        "check_dimension_complete": Q.check_dimension_complete(spark, t.dimension),
        "check_month_range": Q.check_month_range(t.seasonality),
        "reconcile_counts": Q.reconcile_counts(t.annual, t.fact),
        "enforce_contract": Q.enforce_contract(spark, t.fact.schema),
    }


def fused_quality_report(spark: SparkSession, t: BuildTables) -> DataFrame:
    """(check_name, violation_count, status) for every declared check.

    All rules about single fact rows are counted in one pass over the fact. The
    violations of the other checks are tagged with their check name and counted
    together, so the whole report is a single job.
    """
    others = declared_checks(spark, t, fact_rows=False)
    tagged = Q.union_all([df.select(F.lit(name).alias("check_name")) for name, df in others.items()])
    found = tagged.groupBy("check_name").agg(F.count(F.lit(1)).alias("n")).unionByName(fact_row_counts(t.fact))
    counts = found.groupBy("check_name").agg(F.sum("n").alias("n"))
    names = spark.createDataFrame([(n,) for n in CHECK_NAMES], "check_name string")
    return (
        names.join(F.broadcast(counts), "check_name", "left")
        .select(
            "check_name",
            F.coalesce("n", F.lit(0)).cast("long").alias("violation_count"),
            F.when(F.coalesce("n", F.lit(0)) == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
        )
        .orderBy("check_name")
    )
