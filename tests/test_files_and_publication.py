"""Jobs that write files: feed CSV, baseline, year shards, index, gated release and audit."""

from __future__ import annotations

import gzip
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F
from eventmarts.plans import pipeline as P
from eventmarts.plans.build import build_marts
from eventmarts.publish.release import current_version, gated_publish
from eventmarts.publish.shards import ShardBudgetExceeded, write_coverage_index, write_year_shards
from eventmarts.quality.report import CHECK_NAMES
from eventmarts.sources import baseline
from eventmarts.sources.feed_csv import feed_headers, scan_feed_csv


def test_feed_csv_prefers_upper_case_headers(spark, scratch):
    # Made-up rows: both spellings of one header in one file.
    path = os.path.join(scratch, "both.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("event_id,EVENT_ID,state\nlower,upper,ALABAMA\n")
    row = scan_feed_csv(spark, [path]).first()
    assert (row.event_id, row.state, row.event_type) == ("upper", "ALABAMA", None)


def test_feed_headers_are_read_in_one_job(spark, scratch):
    paths = []
    for i in range(6):  # made-up files; one name needs quotes, one folder a space, one file is empty
        folder = os.path.join(scratch, f"day {i % 2}")
        os.makedirs(folder, exist_ok=True)
        paths.append(os.path.join(folder, f"{i}.csv"))
        with open(paths[-1], "w", encoding="utf-8") as out:
            out.write("" if i == 5 else f'event_id,"a, {i % 2}"\n' + f"{i},x\n" * 20_000)
    spark.sparkContext.setJobGroup("headers", "read feed headers")
    groups = feed_headers(spark, paths)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("headers")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(groups) == [("event_id", "a, 0"), ("event_id", "a, 1")] and len(jobs) == 1
    assert scan_feed_csv(spark, paths).groupBy("event_id").count().count() == 5
    assert scan_feed_csv(spark, paths[5:]).count() == 0


def test_baseline_append_refuses_overlap(spark, sf001, small, scratch):
    with pytest.raises(baseline.BaselineError):  # the smallest tables lack some archive years
        baseline.build_confirmed_baseline(P.details(spark, small), f"{scratch}/gaps", 1950, 2024)
    details = P.details(spark, sf001)
    folder = f"{scratch}/baseline"
    per_year = baseline.build_confirmed_baseline(details, folder, 1950, 2024)
    assert per_year.count() == 75
    stored = baseline.read_baseline(spark, folder)
    assert stored.count() == per_year.agg(F.sum("event_count")).first()[0]
    with pytest.raises(baseline.BaselineError):
        baseline.append_disjoint_years(details, folder, 2024, 2025)
    # A run that stopped before its provenance left this folder; nobody reads it and the next run sets it aside.
    shutil.copytree(f"{folder}/data/data_year=2024", f"{folder}/data/data_year=2025")
    assert baseline.read_baseline(spark, folder).count() == stored.count()
    whole = baseline.append_disjoint_years(details, folder, 2025, 2026)
    expected = baseline.compact_baseline(details)
    assert sorted(map(tuple, whole.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    provenance = baseline.read_provenance(spark, folder)
    assert provenance["years"] == list(range(1950, 2027)) and provenance["eventCount"] == expected.count()
    with pytest.raises(baseline.BaselineError):
        baseline.build_confirmed_baseline(details, f"{scratch}/empty", 2024, 2023)


def test_shards_and_index_read_back(spark, small, scratch):
    fact = P.event_fact(spark, small)
    sizes = {r.year: r for r in write_year_shards(fact, scratch).collect()}
    index = write_coverage_index(fact, scratch).collect()[0]
    total = 0
    for year, row in sizes.items():
        path = f"{scratch}/events/{'null' if year is None else year}.json"
        assert os.path.getsize(path) == row.shard_bytes
        doc = json.load(open(path, encoding="ascii"))
        assert doc["schemaVersion"] == "2.0" and doc["year"] == year
        assert len(doc["events"]) == row.event_count
        assert len(doc["events"][0]) == 31
        total += row.event_count
    assert total == fact.count()
    assert [e["count"] for e in json.load(open(f"{scratch}/index.json"))["eventYearIndex"]] == \
        [e["count"] for e in index.eventYearIndex]
    with pytest.raises(ShardBudgetExceeded):  # a single event needs more
        write_year_shards(fact, f"{scratch}/tight", max_bytes=1000)
    assert not os.path.exists(f"{scratch}/tight/events")


def test_large_years_become_consecutive_documents(spark, small, scratch):
    fact = P.event_fact(spark, small)
    whole = {r.year: r for r in write_year_shards(fact, f"{scratch}/whole").collect()}
    budget = 12_000
    cut = {r.year: r for r in write_year_shards(fact, f"{scratch}/cut", budget).collect()}
    several = 0
    for year, row in whole.items():
        name = "null" if year is None else str(year)
        paths = [f"{scratch}/cut/events/{name}.json"]
        while os.path.exists(f"{scratch}/cut/events/{name}-{len(paths) + 1}.json"):
            paths.append(f"{scratch}/cut/events/{name}-{len(paths) + 1}.json")
        several += len(paths) > 1
        assert all(os.path.getsize(p) <= budget for p in paths)
        assert sum(map(os.path.getsize, paths)) == cut[year].shard_bytes
        events = [e["eventKey"] for p in paths for e in json.load(open(p))["events"]]
        assert events == [e["eventKey"] for e in json.load(open(f"{scratch}/whole/events/{name}.json"))["events"]]
        assert (len(paths) > 1) == (row.shard_bytes > budget)
    assert several


def test_one_long_event_leaves_other_documents_full(spark, small, scratch):
    fact = P.event_fact(spark, small).where("record_status = 'confirmed'").withColumn(
        "occurred_at", F.lit("2020-05-01 12:00:00").cast("timestamp_ntz"))
    fact = fact.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(10)))).withColumn(
        "event_key", F.concat_ws(":", "event_key", "copy")).drop("copy")
    fact.write.parquet(f"{scratch}/fact")
    fact = spark.read.parquet(f"{scratch}/fact")
    budget = 24_000
    longest = fact.agg(F.min("event_key")).first()[0]  # its narrative is made up for the test
    fact = fact.withColumn("narrative", F.when(F.col("event_key") == longest, F.lit("long " * 4_000)).otherwise(
        F.substring("narrative", 1, 200)))
    row = write_year_shards(fact, scratch, budget).first()
    sizes = [os.path.getsize(f"{scratch}/events/{name}") for name in os.listdir(f"{scratch}/events") if name.endswith(".json")]
    assert max(sizes) <= budget and sum(sizes) == row.shard_bytes
    assert 5 < len(sizes) <= row.shard_bytes / (budget * 3 / 4) + 3


REPORT = "check_name string, violation_count bigint, status string"


def test_gate_refusal_keeps_previous_version(spark, small, scratch):
    build = build_marts(spark, small, f"{scratch}/build")
    publication = f"{scratch}/publication"
    passing = spark.createDataFrame([(name, 0, "pass") for name in CHECK_NAMES], REPORT)
    first = gated_publish(build.tables.fact, passing, publication).collect()[0]
    assert first.status == "published" and first.event_count == build.tables.fact.count()
    # A made-up failing report: two checks found violations.
    bad = {"check_unique": 3, "check_not_null": 2}
    failing = spark.createDataFrame(
        [(name, bad.get(name, 0), "fail" if name in bad else "pass") for name in CHECK_NAMES], REPORT)
    refused = gated_publish(build.tables.fact, failing, publication).collect()[0]
    assert refused.status == "refused" and refused.shard_count == 0 and refused.version is None
    assert refused.failed_checks == ["check_not_null", "check_unique"]
    for incomplete in (passing.limit(0), passing.where("check_name <> 'check_grain'")):
        refused = gated_publish(build.tables.fact, incomplete, publication).collect()[0]
        assert refused.status == "refused" and "check_grain" in refused.failed_checks
    assert current_version(spark, publication).endswith(first.version)


def test_unbudgeted_shards_are_ordered_json_lines(spark, small, scratch):
    fact = P.event_fact(spark, small)
    sizes = write_year_shards(fact, scratch, max_bytes=None)
    lines = spark.read.text(f"{scratch}/events").select(
        "year", F.col("_metadata.file_name").alias("f"), F.monotonically_increasing_id().alias("i"),
        F.get_json_object("value", "$.eventKey").alias("k"))
    assert lines.count() == fact.count() == sizes.agg(F.sum("event_count")).first()[0]
    instants = {r.event_key: r.occurred_at_utc for r in fact.select("event_key", "occurred_at_utc").collect()}
    by_year = {}
    for r in lines.orderBy("year", "f", "i").collect():
        by_year.setdefault(r.year, []).append(r.k)
    for keys in by_year.values():
        order = [(instants[k] is None, -(instants[k].timestamp() if instants[k] else 0), k) for k in keys]
        assert order == sorted(order)
