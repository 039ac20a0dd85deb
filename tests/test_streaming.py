"""Streaming merges: a stop and restart gives the same table as one run, and a replay changes nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from eventmarts.plans import pipeline as P
from eventmarts.streaming.revisions import merge_confirmed_revisions


def land(df, folder, predicate):
    df.where(predicate).coalesce(1).write.mode("append").parquet(folder)


def test_revision_merge_is_order_independent(spark, small, scratch):
    details = P.details(spark, small)
    files = [r.file_name for r in details.select("file_name").distinct().orderBy(F.desc("file_name")).collect()]
    landing, state = f"{scratch}/archive", f"{scratch}/merged"
    half = len(files) // 2
    land(details, landing, F.col("file_name").isin(*files[:half]))
    merge_confirmed_revisions(spark, landing, state, max_files_per_trigger=1)
    land(details, landing, F.col("file_name").isin(*files[half:]))
    merged = merge_confirmed_revisions(spark, landing, state, max_files_per_trigger=1)
    raw = P.raw_confirmed(spark, small, provenance=True)
    cols = ["event_id", "state", "occurred_at", "property_damage_usd", "crop_damage_usd", "data_year", "file_name"]
    assert sorted(map(tuple, merged.select(*cols).collect()), key=repr) == sorted(
        map(tuple, raw.select(*cols).collect()), key=repr)


def test_parts_of_an_archive_file_may_arrive_apart(spark, small, scratch):
    details = P.details(spark, small)
    landing, state = f"{scratch}/archive", f"{scratch}/merged"
    part = F.pmod(F.xxhash64("event_id", "begin_date_time"), F.lit(3))
    for i in (2, 0):
        land(details, landing, part == i)
    merge_confirmed_revisions(spark, landing, state, max_files_per_trigger=1)
    land(details, landing, part == 1)
    merged = merge_confirmed_revisions(spark, landing, state, max_files_per_trigger=1)
    raw = P.raw_confirmed(spark, small, provenance=True).select(*merged.columns)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)


def test_a_repeated_delivery_changes_nothing(spark, small, scratch):
    details = P.details(spark, small)
    landing, state = f"{scratch}/archive", f"{scratch}/merged"
    newest = P.raw_confirmed(spark, small, provenance=True).agg(F.max("file_name")).first()[0]
    for i in range(3):
        land(details, landing, F.col("file_name") == newest)
        if i != 1:  # the second copy arrives in one batch with the third
            merged = merge_confirmed_revisions(spark, landing, state, max_files_per_trigger=5)
            expected = P.raw_confirmed(spark, small, provenance=True).where(F.col("file_name") == newest).select(*merged.columns)
            assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
