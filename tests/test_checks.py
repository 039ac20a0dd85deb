"""Each check on clean input and on input seeded with the fault it looks for."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmarts.plans import pipeline as P
from eventmarts.publish.payloads import event_payloads
from eventmarts.quality import checks as Q
from eventmarts.sources import archive
from eventmarts.sources.intensity import intensity_dimension
from eventmarts.sources.preliminary import filter_preliminary_scope, incremental_report_extract


@pytest.fixture(scope="module")
def fact(spark, data_root):
    return P.event_fact(spark, f"{data_root}/sf0.001").cache()


def test_domain_faults_are_found(spark, fact):
    clean = Q.check_event_domains(fact.where(F.col("state").isNotNull() & F.col("occurred_at").isNotNull()))
    seeded = fact.limit(1).withColumns({
        "state": F.lit("FL"), "begin_latitude": F.lit(95.0), "begin_longitude": F.lit(None).cast("double"),
        "occurred_at_utc_offset": F.lit("-6"), "source_system": F.lit("iem_lsr"), "is_surveyed_track": F.lit(True),
    })
    rules = {r.rule for r in Q.check_event_domains(seeded).collect()}
    assert rules == {"state", "latitude", "half_pair", "offset_format", "surveyed", "status_system"}
    assert {r.rule for r in clean.collect()} <= {"half_pair", "latitude", "longitude"}


def test_cutoff_fields_and_payload_faults(spark, fact):
    assert Q.check_cutoff(fact).count() == 0 and Q.check_fields_unset(fact).count() == 0
    early = fact.where("record_status = 'preliminary'").limit(1).withColumn(
        "occurred_at_utc", F.lit("1999-01-01 00:00:00").cast("timestamp_ntz")).withColumn("injuries", F.lit(1))
    seeded = fact.unionByName(early)
    assert Q.check_cutoff(seeded).count() == 1
    assert [r.set_fields for r in Q.check_fields_unset(seeded).collect()] == [["injuries"]]
    payloads = event_payloads(seeded.limit(1).withColumns({
        "event_id": F.lit(""), "record_status": F.lit("preliminary"), "is_surveyed_track": F.lit(None).cast("boolean"),
    }))
    assert {r.rule for r in Q.check_payloads(payloads).collect()} == {"empty_id", "status_system", "surveyed_track"}
    assert Q.check_payloads(event_payloads(fact)).count() == 0


def test_contract_dimension_and_reconcile(spark, fact):
    assert Q.enforce_contract(spark, fact.schema).count() == 0
    broken = fact.drop("wfo").withColumn("rating_value", F.col("rating_value").cast("long")).withColumn("x", F.lit(1))
    found = {(r.column_name, r.expected_type, r.actual_type) for r in Q.enforce_contract(spark, broken.schema).collect()}
    assert found == {("wfo", "string", None), ("rating_value", "int", "bigint"), ("x", None, "int")}
    dim = intensity_dimension(spark)
    assert Q.check_intensity_definitions(dim).count() == 0 and Q.check_dimension_complete(spark, dim).count() == 0
    bad = dim.where("rating_code <> 'EF5'").withColumn(
        "wind_estimate_high_mph", F.when(F.col("rating_code") == "F0", F.lit(1)).otherwise(F.col("wind_estimate_high_mph")))
    assert [r.rule for r in Q.check_intensity_definitions(bad).collect()] == ["wind_order"]
    assert [r.rating_code for r in Q.check_dimension_complete(spark, bad).collect()] == ["EF5"]
    from eventmarts.operators.rollups import annual_counts
    annual = annual_counts(fact)
    assert Q.reconcile_counts(annual, fact).count() == 0
    shifted = annual.withColumn("confirmed_tornadoes", F.col("confirmed_tornadoes") + 1).limit(1)
    assert Q.reconcile_counts(shifted, fact).count() == annual.count()


def test_freshness_grades(spark):
    schema = T.StructType([T.StructField("fetched_at", T.TimestampNTZType())])
    loads = spark.createDataFrame([(dt.datetime(2027, 1, 1),)], schema)
    def grade(as_of):
        return Q.check_freshness(loads, as_of).first()

    assert grade("2027-01-02 00:00:00").status == "pass"
    assert grade("2027-01-04 00:00:00").status == "warn" and grade("2027-01-04 00:00:00").age_seconds == 259200
    assert grade("2027-01-09 00:00:01").status == "error"
    assert Q.check_freshness(spark.createDataFrame([], schema)).first().status == "error"


def test_coverage_and_extract_parameters(spark, small):
    listings = spark.read.parquet(f"{small}/archive_listings.parquet")
    revisions = archive.latest_file_revisions(listings)
    with pytest.raises(ValueError):
        archive.year_coverage(listings, revisions, 2000, 1999)
    strict = {r.status for r in archive.year_coverage(listings, revisions, 2026, 2030, strict=True).collect()}
    lenient = {r.status for r in archive.year_coverage(listings, revisions, 2027, 2030).collect()}
    assert "error" in strict and lenient == {"skipped"}
    scoped = filter_preliminary_scope(P.reports(spark, small), keep_time=True)
    confirmed = P.raw_confirmed(spark, small)
    with pytest.raises(ValueError):
        incremental_report_extract(scoped, confirmed, start="not a time")
    empty = incremental_report_extract(scoped, confirmed, start="2026-06-01T00:00:00Z", end="2026-05-01T00:00:00")
    assert empty.count() == 0
    window = incremental_report_extract(scoped, confirmed, start="2026-03-01T00:00:00+00:00")
    assert window.agg(F.min("slice_number")).first()[0] == 0
    assert window.where(F.col("valid_utc") < F.lit("2026-03-01").cast("timestamp_ntz")).count() == 0


def test_extract_falls_back_without_confirmed_rows(spark, small):
    scoped = filter_preliminary_scope(P.reports(spark, small), keep_time=True)
    empty = P.raw_confirmed(spark, small).limit(0)
    lines = incremental_report_extract(scoped, empty)
    in_year = scoped.where((F.col("valid_utc") >= F.lit("2026-01-01").cast("timestamp_ntz"))
                           & (F.col("valid_utc") < F.lit("2027-01-01").cast("timestamp_ntz")))
    assert lines.count() == in_year.count() > 0
    from eventmarts.operators import conform as C
    from eventmarts.sources.preliminary import load_raw_preliminary

    staged = C.stage_preliminary(load_raw_preliminary(lines))
    assert C.admit_after_cutoff(staged, C.stage_confirmed(empty)).count() == 0


def test_repeated_counties_and_impossible_months_are_found(spark):
    # Made-up rollup rows for the test.
    county = spark.createDataFrame([("AL", "DALE", 1), ("AL", "DALE", 2), ("AL", None, 3), ("AL", None, 4), ("GA", "DALE", 5)],
                                   "state string, county string, n int")
    assert {tuple(r) for r in Q.check_grain(county).collect()} == {("AL", "DALE", 2), ("AL", None, 2)}
    months = spark.createDataFrame([("dixie", 0), ("dixie", 1), ("dixie", 12), ("dixie", 13), ("dixie", None)],
                                   "region string, month_number int")
    assert {r.month_number for r in Q.check_month_range(months).collect()} == {0, 13}


def test_the_report_counts_what_the_checks_list(spark, small, scratch):
    from eventmarts.plans.build import build_marts
    from eventmarts.publish.payloads import event_payloads

    build = build_marts(spark, small, scratch)
    fact = build.tables.fact
    counts = {r.check_name: r.violation_count for r in build.quality_report.collect()}
    assert counts["check_event_domains"] == Q.check_event_domains(fact).count()
    assert counts["check_cutoff"] == Q.check_cutoff(fact).count()
    assert counts["check_fields_unset"] == Q.check_fields_unset(fact).count()
    assert counts["check_payloads"] == Q.check_payloads(event_payloads(fact)).count()
    assert counts["reconcile_counts"] == 0
    plan = fused_plan(spark, build)
    assert sum("is_surveyed_track" in line for line in plan.splitlines() if "FileScan" in line) == 1


def fused_plan(spark, build):
    from eventmarts.quality.report import fused_quality_report

    return fused_quality_report(spark, build.tables)._jdf.queryExecution().executedPlan().toString()
