"""The build, its namespaces, the scheduled refresh, recent-year appends and payload shaping."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from eventmarts.operators.conform import stage_confirmed, stage_preliminary
from eventmarts.plans import ingest, marts
from eventmarts.plans import pipeline as P
from eventmarts.publish.payloads import PAYLOAD_FIELDS, event_payloads
from eventmarts.sources import archive


def test_refresh_stages(spark, small):
    stages = {r.stage: (r.row_count, r.status) for r in marts.refresh_event_marts_job(spark, small).collect()}
    assert list(stages) == ["raw_confirmed", "raw_preliminary", "fact", "annual", "county", "seasonality",
                            "checks", "publication"]
    fact_rows = P.event_fact(spark, small).count()
    assert stages["fact"] == (fact_rows, "done")
    if stages["checks"][1] == "pass":
        assert stages["publication"] == (fact_rows, "published")
    else:
        assert stages["publication"] == (0, "refused")


def test_recent_years_are_appended_once(spark, sf001, scratch):
    details = P.details(spark, sf001)
    listings = spark.read.parquet(f"{sf001}/archive_listings.parquet")
    newest = listings.orderBy(F.desc("fetched_at"), F.desc("listing_id")).first().listing_id
    revisions = archive.latest_file_revisions(listings.where(F.col("listing_id") == newest))
    raw_path = f"{scratch}/raw"
    base = P.raw_confirmed(spark, sf001, provenance=True).where("data_year <= 2024")
    base.write.partitionBy("data_year").parquet(raw_path)
    report = {r.year: r for r in ingest.refresh_recent_confirmed(details, revisions, raw_path, 2025).collect()}
    stored = spark.read.parquet(raw_path)
    for year, row in report.items():
        assert row.status == "appended"
        assert stored.where(F.col("file_name") == row.file_name).count() == row.appended_rows
    assert stored.count() == base.count() + sum(r.appended_rows for r in report.values())


def test_payload_fields_equal_fact_columns(spark, small):
    fact = P.event_fact(spark, small)
    keyed = fact.select("event_key", *[F.col(c).alias(f"fact_{c}") for _, c in PAYLOAD_FIELDS if c])
    payloads = event_payloads(fact)
    joined = payloads.join(keyed.dropDuplicates(["event_key"]), payloads.eventKey == keyed.event_key)
    for name, column in PAYLOAD_FIELDS:
        if column:
            assert joined.where(~F.col(name).eqNullSafe(F.col(f"fact_{column}"))).count() == 0, name
    regions = {tuple(r.regionIds) for r in payloads.collect()}
    assert regions <= {(), ("alabama", "dixie"), ("dixie",), ("tornado",)}
