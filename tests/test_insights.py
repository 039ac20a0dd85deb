"""Seed definitions, report versions, verification and outbreaks against plain Python over the test tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from eventmarts.plans import ingest, insights
from eventmarts.plans import pipeline as P
from eventmarts.sources.intensity import INTENSITY_ROWS


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def as_int(text):
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return int(abs(value) + 0.5) * (1 if value >= 0 else -1)


def test_landed_definitions(spark, tables):
    lines = spark.read.parquet(f"{tables}/intensity_seeds.parquet").collect()
    seeds = {r.seed_id for r in lines}
    defined = {(r.seed_id, r.rating_code) for r in lines}
    missing = {(s, row[0]) for s in seeds for row in INTENSITY_ROWS} - defined
    assert {tuple(r) for r in insights.check_dimension_complete_job(spark, tables).collect()} == missing

    broken = set()
    for r in lines:
        value, low, high = (as_int(r[c]) for c in insights.NUMBERS)
        rules = {
            "rating_value": r.scale_system in ("F", "EF") and value is not None and not 0 <= value <= 5,
            "unknown_value": r.scale_system == "Unknown" and value is not None,
            "negative_wind": low is not None and low < 0,
            "wind_order": None not in (low, high) and high < low,
        }
        broken |= {(r.line_id, r.seed_id, rule) for rule, bad in rules.items() if bad}
    assert {tuple(r) for r in insights.check_intensity_definitions_job(spark, tables).collect()} == broken

    found = {r.rating_code: r.agreeing_seeds for r in insights.intensity_dimension_job(spark, tables).collect()}
    assert found == {row[0]: len({
        r.seed_id for r in lines
        if (r.rating_code, r.scale_system, as_int(r.rating_value), r.intensity_class) == row[:4]}) for row in INTENSITY_ROWS}


def place(text):
    return (text or "").strip().upper() or None


def test_report_versions(spark, tables):
    lines = {r.report_id: r for r in ingest.dedup_reports_job(spark, tables).collect()}
    found = insights.consolidate_reports_job(spark, tables).collect()
    ids = [i for r in found for i in (r.report_id, *r.superseded_ids)]
    assert sorted(ids) == sorted(lines)
    for r in found:
        latest = lines[r.report_id]
        arrival = (latest.landed_at, latest.file_name, latest.line_number)
        for old in (lines[i] for i in r.superseded_ids):
            assert (old.landed_at, old.file_name, old.line_number) < arrival
            assert [place(old[c]) for c in ("wfo", "state", "county", "city")] == [
                place(latest[c]) for c in ("wfo", "state", "county", "city")]
    keys = {(r.valid_utc, *[place(lines[r.report_id][c]) for c in ("wfo", "state", "county", "city")],
             *[as_float(lines[r.report_id][c]) for c in ("lat", "lon")]) for r in found}
    assert len(keys) == len(found)


def as_float(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def test_report_verification(spark, tables):
    tornadoes = defaultdict(list)
    for r in P.event_fact(spark, tables).where("record_status = 'confirmed' and occurred_at_utc is not null").select(
            "state", "county", "occurred_at_utc", "event_key").collect():
        tornadoes[place(r.state), place(r.county)].append((r.occurred_at_utc, r.event_key))
    newest = max(t for rows in tornadoes.values() for t, _ in rows)
    times = {r.report_id: r.valid_utc for r in insights._latest_reports(spark, tables).select("report_id", "valid_utc").collect()}
    lines = {r.report_id: r for r in ingest.dedup_reports_job(spark, tables).collect()}
    expected = set()
    for i, line in lines.items():
        where = place(line.state), place(line.county)
        near = [(abs(t - times[i]), key) for t, key in (tornadoes.get(where, []) if None not in where else [])
                if abs(t - times[i]) <= dt.timedelta(hours=24)]
        if near:
            apart, key = min(near)
            expected.add((i, "confirmed", key, int(apart.total_seconds())))
        else:
            expected.add((i, "pending" if times[i] > newest else "unconfirmed", None, None))
    assert {tuple(r) for r in insights.verify_preliminary_reports_job(spark, tables).collect()} == expected


def test_outbreaks(spark, tables):
    rows = P.event_fact(spark, tables).where("record_status = 'confirmed' and occurred_at_utc is not null").distinct().collect()
    expected = []
    for region, flag in (("alabama", "is_alabama"), ("dixie", "is_dixie_cohort"), ("tornado", "is_tornado_cohort")):
        groups = []
        for r in sorted((r for r in rows if r[flag]), key=lambda r: r.occurred_at_utc):
            if not groups or r.occurred_at_utc - groups[-1][-1].occurred_at_utc > dt.timedelta(hours=6):
                groups.append([])
            groups[-1].append(r)
        for g in groups:
            rated = [(r.rating_value, r.rating_code) for r in g if r.rating_value is not None]

            def total(column, g=g):
                known = [r[column] for r in g if r[column] is not None]
                return sum(known) if known else None

            expected.append((region, g[0].occurred_at_utc, g[-1].occurred_at_utc, len(g), sorted({r.state for r in g}),
                             total("injuries"), total("fatalities"), max(rated)[1] if rated else None))
    found = [tuple(r) for r in insights.tornado_outbreaks_job(spark, tables).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
