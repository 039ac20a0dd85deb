"""Physical plans: no Python in the hot path, bounded broadcasts, one shuffle for deduplication."""

from __future__ import annotations

from eventmarts.operators import conform as C
from eventmarts.operators import rollups as R
from eventmarts.plans import ingest
from eventmarts.plans import pipeline as P
from eventmarts.sources.intensity import intensity_dimension


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_and_broadcasts_the_dimension(spark, small):
    fact = P.event_fact(spark, small)
    plan = plan_of(fact)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    enriched = plan_of(C.enrich_intensity(C.stage_confirmed(P.raw_confirmed(spark, small)),
                                          intensity_dimension(spark)))
    assert "BroadcastHashJoin" in enriched


def test_scans_prune_columns_and_dedup_shuffles_once(spark, small):
    plan = plan_of(ingest.dedup_reports_job(spark, small))
    assert plan.count("Exchange hashpartitioning") == 1
    seasonal = plan_of(R.monthly_seasonality(P.event_fact(spark, small)))
    assert "Expand" not in seasonal and "Generate explode" in seasonal
    listing = plan_of(ingest.normalize_ratings_job(spark, small))
    assert "ReadSchema: struct<tor_f_scale:string>" in listing


def test_confirmed_answers_read_only_what_they_need(spark, small):
    annual = plan_of(R.annual_counts(P.event_fact(spark, small)))
    scans = [line for line in annual.splitlines() if "FileScan parquet" in line and "tor_f_scale" in line]
    assert scans and all("EqualTo(event_type,Tornado)" in line for line in scans)
    assert "event_narrative" not in annual
