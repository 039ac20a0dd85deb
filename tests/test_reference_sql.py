"""Jobs compared with their DuckDB reference SQL over the same tables."""

from __future__ import annotations

import pytest

from compare import differences
from eventmarts.plans import checks, explorer, ingest, marts
from eventmarts.plans import reference_sql as sql

PAIRS = [
    (ingest.filter_confirmed_scope_job, sql.CONFIRMED_SCOPE_SQL),
    (ingest.filter_preliminary_scope_job, sql.PRELIMINARY_SCOPE_SQL),
    (ingest.dedup_reports_job, sql.LATEST_REPORT_LINES_SQL),
    (ingest.assign_report_ids_job, sql.REPORT_IDENTITIES_SQL),
    (ingest.normalize_states_job, sql.STATE_CODES_SQL),
    (ingest.resolve_utc_offsets_job, sql.ZONE_OFFSETS_SQL),
    (ingest.normalize_damage_job, sql.DAMAGE_DOLLARS_SQL),
    (ingest.normalize_local_times_job, sql.LOCAL_TIME_TEXT_SQL),
    (ingest.normalize_utc_times_job, sql.REPORT_UTC_TIMES_SQL),
    (ingest.coerce_numerics_job, sql.NUMERIC_TEXT_SQL),
    (ingest.normalize_ratings_job, sql.RATING_CODES_SQL),
    (ingest.split_event_times_job, sql.SPLIT_EVENT_TIMES_SQL),
    (ingest.latest_file_revisions_job, sql.NEWEST_LISTED_FILES_SQL),
    (ingest.year_coverage_job, sql.LISTING_YEAR_COVERAGE_SQL),
    (ingest.incremental_report_extract_job, sql.REPORT_EXTRACT_SQL),
    (ingest.baseline_provenance_job, sql.BASELINE_PROVENANCE_SQL),
    (ingest.compact_baseline_job, sql.BASELINE_ROWS_SQL),
    (marts.stage_confirmed_job, sql.STAGED_CONFIRMED_SQL),
    (marts.stage_preliminary_job, sql.STAGED_PRELIMINARY_SQL),
    (marts.tag_cohorts_job, sql.COHORT_FLAGS_SQL),
    (marts.enrich_intensity_job, sql.CONFIRMED_INTENSITY_SQL),
    (marts.stamp_provenance_job, sql.EVENT_PROVENANCE_SQL),
    (marts.fan_out_cohorts_job, sql.EVENT_COHORT_ROWS_SQL),
    (marts.annual_counts_job, sql.ALABAMA_ANNUAL_COUNTS_SQL),
    (marts.county_impact_job, sql.ALABAMA_COUNTY_IMPACT_SQL),
    (marts.state_annual_counts_job, sql.STATE_ANNUAL_COUNTS_SQL),
    (marts.monthly_seasonality_job, sql.COHORT_MONTHLY_SEASONALITY_SQL),
    (marts.event_year_index_job, sql.EVENTS_PER_YEAR_SQL),
    (marts.event_coverage_job, sql.EVENT_COVERAGE_SQL),
    (marts.order_for_publication_job, sql.PUBLICATION_ORDER_SQL),
    (marts.format_event_times_job, sql.EVENT_TIME_TEXT_SQL),
    (marts.event_payloads_job, sql.PUBLISHED_EVENT_RECORDS_SQL),
    (checks.check_not_null_job, sql.NOT_NULL_VIOLATIONS_SQL),
    (checks.check_unique_job, sql.REPEATED_UNIQUE_VALUES_SQL),
    (checks.check_accepted_values_job, sql.OUTSIDE_ACCEPTED_VALUES_SQL),
    (checks.check_non_negative_job, sql.NEGATIVE_MEASURES_SQL),
    (checks.check_event_domains_job, sql.EVENT_DOMAIN_VIOLATIONS_SQL),
    (checks.check_cutoff_job, sql.CUTOFF_VIOLATIONS_SQL),
    (checks.check_fields_unset_job, sql.SET_PRELIMINARY_FIELDS_SQL),
    (checks.check_freshness_job, sql.PRELIMINARY_FRESHNESS_SQL),
    (checks.reconcile_counts_job, sql.ANNUAL_RECONCILIATION_SQL),
    (checks.check_payloads_job, sql.PAYLOAD_RULE_VIOLATIONS_SQL),
    (explorer.node_inventory_job, sql.NODE_INVENTORY_SQL),
    (explorer.column_catalog_job, sql.COLUMN_CATALOG_SQL),
    (explorer.lineage_edges_job, sql.LINEAGE_EDGES_SQL),
    (explorer.node_test_outcomes_job, sql.NODE_TEST_OUTCOMES_SQL),
    (explorer.run_summary_job, sql.RUN_SUMMARY_SQL),
    (explorer.publish_gate_status_job, sql.PUBLISH_GATE_SQL),
    (explorer.export_project_explorer_job, sql.EXPLORER_RUNS_SQL),
]


@pytest.mark.parametrize("job,reference", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_reference_on_odd_rows(spark, odd, job, reference):
    assert differences(job(spark, odd), odd, reference) == []


@pytest.mark.parametrize("job,reference", [
    (marts.alabama_annual_from_feeds_job, sql.ALABAMA_ANNUAL_COUNTS_SQL),
    (marts.county_impact_job, sql.ALABAMA_COUNTY_IMPACT_SQL),
    (marts.build_event_fact_job, sql.EVENT_FACT_SQL),
    (marts.build_tested_marts_job, sql.BUILD_RELATION_COUNTS_SQL),
    (ingest.load_raw_confirmed_job, sql.RAW_CONFIRMED_SQL),
    (ingest.load_raw_preliminary_job, sql.RAW_PRELIMINARY_SQL),
], ids=["alabama_annual", "county", "stored_fact", "build_relations", "raw_confirmed", "raw_preliminary"])
def test_job_matches_reference_at_sf001(spark, sf001, job, reference):
    assert differences(job(spark, sf001), sf001, reference) == []


def test_fact_is_invariant_to_zone_and_partitioning(spark, small):
    from eventmarts.plans.pipeline import event_fact

    baseline = sorted(map(tuple, event_fact(spark, small).collect()), key=repr)
    before_zone = spark.conf.get("spark.sql.session.timeZone")
    before_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = sorted(map(tuple, event_fact(spark, small).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before_zone)
        spark.conf.set("spark.sql.shuffle.partitions", before_parts)
    assert again == baseline
