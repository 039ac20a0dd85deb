"""Event history, feed accounting, places and failure impact against plain Python."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventmarts.operators.proximity import nearest_past_tornadoes, tornado_day_map
from eventmarts.plans import explorer, ingest, insights
from eventmarts.plans import pipeline as P
from eventmarts.schemas import RAW_CONFIRMED_COLUMNS
from eventmarts.sources.confirmed import load_raw_confirmed


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def miles(a, b):
    """Great-circle distance from the angle between two points in space."""
    (x, y, z), (u, v, w) = (
        (math.cos(math.radians(p)) * math.cos(math.radians(q)), math.cos(math.radians(p)) * math.sin(math.radians(q)),
         math.sin(math.radians(p))) for p, q in (a, b))
    cross = math.hypot(y * w - z * v, z * u - x * w, x * v - y * u)
    return 6371.0088 * math.atan2(cross, x * u + y * v + z * w) / 1.609344


def test_every_past_state_can_be_restored(spark, tables):
    details = P.details(spark, tables)
    files = {r.file_name for r in details.select("file_name").distinct().collect()}
    revisions = defaultdict(list)
    for name in files:
        revisions[int(re.search(r"_d(\d{4})_", name)[1])].append(re.search(r"_c(\d{8})", name)[1])
    history = insights.confirmed_event_history_job(spark, tables).collect()
    restored = set()
    for r in history:
        for revision in revisions[r.data_year]:
            if r.valid_from <= revision and (r.valid_to is None or revision < r.valid_to):
                restored.add((r.data_year, revision, *[r[c] for c in RAW_CONFIRMED_COLUMNS]))
    rows = load_raw_confirmed(details, newest_only=False, provenance=True).collect()
    assert restored == {(r.data_year, re.search(r"_c(\d{8})", r.file_name)[1], *[r[c] for c in RAW_CONFIRMED_COLUMNS])
                        for r in rows}
    assert len({(r.data_year, r.event_id, r.valid_from) for r in history}) == len(history)
    versions = {(r.data_year, r.event_id, r.valid_from): r for r in history}
    for r in history:  # a version ends only where the next one differs or the event is missing
        following = versions.get((r.data_year, r.event_id, r.valid_to))
        assert following is None or any(r[c] != following[c] for c in RAW_CONFIRMED_COLUMNS)


def test_every_landed_row_is_accounted_for(spark, tables):
    counts = insights.account_for_feed_rows_job(spark, tables).collect()
    total, reached = Counter(), Counter()
    for r in counts:
        assert r.row_count > 0
        total[r.feed, r.file_name] += r.row_count
        reached[r.feed] += r.row_count * (r.outcome == "fact")
    for feed in ("storm_details", "storm_reports"):
        landed = spark.read.parquet(f"{tables}/{feed}.parquet").groupBy("file_name").count().collect()
        assert {(feed, r.file_name): r["count"] for r in landed} == {k: n for k, n in total.items() if k[0] == feed}
    fact = Counter(r.record_status for r in P.event_fact(spark, tables).select("record_status").collect())
    assert (reached["storm_details"], reached["storm_reports"]) == (fact["confirmed"], fact["preliminary"])
    scoped = Counter(r.file_name for r in ingest.filter_preliminary_scope_job(spark, tables).collect())
    in_scope = Counter()
    for r in counts:
        if r.feed == "storm_reports" and r.outcome in ("period", "repeat", "fact"):
            in_scope[r.file_name] += r.row_count
    assert in_scope == scoped


# Made-up places: both poles, both sides of the date line, far islands, and two at the same point.
PLACES = [(90.0, 10.0), (89.9, -170.0), (-90.0, 0.0), (0.0, 180.0), (0.1, -180.0), (0.0, 179.9), (0.0, -179.9),
          (33.0, -87.0), (33.0, -87.0), (33.2, -87.1), (33.4, -87.25), (-45.0, 170.0), (91.0, 0.0), (None, 5.0)]


def made_up_fact(spark):
    rows = [(f"c{i:02d}", "confirmed", lat, lon, f"2020-05-{i % 4 + 1:02d} 12:00:00", i % 4) for i, (lat, lon) in enumerate(PLACES)]
    rows += [("c07", "confirmed", 10.0, 10.0, "2020-05-09 12:00:00", None), *rows[:3]]  # one event at two places, and repeats
    rows += [(f"p{i:02d}", "preliminary", lat, lon, "2026-05-01 12:00:00", None) for i, (lat, lon) in enumerate(PLACES)]
    return spark.createDataFrame(rows, "event_key string, record_status string, begin_latitude double, "
                                       "begin_longitude double, occurred_at string, rating_value int").withColumn(
        "occurred_at", F.col("occurred_at").cast("timestamp_ntz"))


def located_rows(fact, status):
    return [r for r in fact.where(F.col("record_status") == status).collect()
            if r.begin_latitude is not None and r.begin_longitude is not None
            and abs(r.begin_latitude) <= 90 and abs(r.begin_longitude) <= 180]


def test_nearest_tornadoes(spark, odd, tmp_path):
    P.event_fact(spark, odd).write.parquet(str(tmp_path / "fact"))
    for fact in (made_up_fact(spark), spark.read.parquet(str(tmp_path / "fact"))):
        tornadoes = located_rows(fact, "confirmed")
        found = defaultdict(list)
        for r in sorted(nearest_past_tornadoes(fact).collect(), key=lambda r: (r.report_key, r.rank)):
            found[r.report_key].append((r.rank, r.tornado_key, r.distance_miles))
        reports = located_rows(fact, "preliminary")
        assert set(found) == {r.event_key for r in reports}
        for report in reports:
            nearest = {}
            for t in tornadoes:
                apart = miles((report.begin_latitude, report.begin_longitude), (t.begin_latitude, t.begin_longitude))
                nearest[t.event_key] = min(apart, nearest.get(t.event_key, apart))
            got = found[report.event_key]
            assert [rank for rank, _, _ in got] == list(range(1, min(5, len(nearest)) + 1))
            assert [d for _, _, d in got] == pytest.approx(sorted(nearest.values())[:5], abs=1e-4)
            for _, key, apart in got:
                assert nearest[key] == pytest.approx(apart, abs=1e-4)
    ties = [r.tornado_key for r in nearest_past_tornadoes(made_up_fact(spark)).where("report_key = 'p07'").orderBy("rank").collect()]
    assert ties[:2] == ["c07", "c08"]


def test_day_map(spark, small, tmp_path):
    P.event_fact(spark, small).write.parquet(str(tmp_path / "fact"))
    for fact in (made_up_fact(spark), spark.read.parquet(str(tmp_path / "fact"))):
        days, strong = defaultdict(set), defaultdict(set)
        for t in located_rows(fact, "confirmed"):
            if t.occurred_at is None:
                continue
            first = math.ceil((t.begin_latitude - 0.4) * 4)
            for row in range(max(first, -360), min(first + 4, 360) + 1):
                for column in range(-720, 720):
                    point = row / 4, column / 4
                    if miles(point, (t.begin_latitude, t.begin_longitude)) <= 25:
                        days[point].add(t.occurred_at.date())
                        if (t.rating_value or 0) >= 2:
                            strong[point].add(t.occurred_at.date())
        found = {(r.latitude, r.longitude): (r.tornado_days, r.significant_days, r.last_day)
                 for r in tornado_day_map(fact).collect()}
        assert found == {p: (len(d), len(strong[p]), max(d)) for p, d in days.items()}


def test_failure_impact(spark, tables):
    edges = defaultdict(set)
    for r in explorer.lineage_edges_job(spark, tables).collect():
        edges[r.run_id, r.upstream_id].add(r.downstream_id)
    nodes = explorer.node_inventory_job(spark, tables).collect()
    faulty = {(r.run_id, r.unique_id) for r in nodes if r.build_status not in (None, "success", "pass")}
    faulty |= {(r.run_id, r.node_id) for r in explorer.node_test_outcomes_job(spark, tables).collect()
               if r.status in ("fail", "error")}
    causes, distances = defaultdict(set), {}
    for run, cause in faulty:
        step, seen, distance = {cause}, set(), 0
        while step:
            for node in step:
                causes[run, node].add(cause)
                distances[run, node] = min(distance, distances.get((run, node), distance))
            seen |= step
            step = {d for node in step for d in edges[run, node]} - seen
            distance += 1
    kinds = {(r.run_id, r.unique_id): r.resource_type for r in nodes}
    found = [(r.run_id, r.unique_id, r.resource_type, r.distance, tuple(r.causes))
             for r in explorer.failure_impact_job(spark, tables).collect()]
    assert sorted(found) == sorted((*k, kinds[k], distances[k], tuple(sorted(c))) for k, c in causes.items())


def test_failures_travel_around_circles(spark):
    # A made-up run whose models depend on each other in a circle.
    def model(name, *upstream):
        return {"package_name": "p", "resource_type": "model", "name": name, "depends_on": {"nodes": list(upstream)}}

    manifest = {"metadata": {"project_name": "p"}, "nodes": {"a": model("a", "c"), "b": model("b", "a", "a"), "c": model("c", "b")}}
    results = {"results": [{"unique_id": "a", "status": "error"}, {"unique_id": "b", "status": "success"}]}
    frames = [spark.createDataFrame([(1, json.dumps(body))], "run_id long, body string") for body in (manifest, results)]
    found = explorer.failure_impact(*frames).orderBy("unique_id").collect()
    assert [(r.unique_id, r.distance, r.causes) for r in found] == [("a", 0, ["a"]), ("b", 1, ["a"]), ("c", 2, ["a"])]
