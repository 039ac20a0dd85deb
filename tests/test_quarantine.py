"""Sound events are published and faulty ones set aside, never both."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from eventmarts.publish.quarantine import publish_with_quarantine
from eventmarts.publish.release import audit_publication, current_version
from eventmarts.publish.shards import ShardBudgetExceeded
from eventmarts.schemas import FACT_COLUMN_NAMES, FACT_SCHEMA

# A made-up tornado; each test row changes some of its fields.
SOUND = dict.fromkeys(FACT_COLUMN_NAMES) | {
    "event_key": "a", "event_id": "1", "occurred_at": dt.datetime(2020, 4, 5, 6), "occurred_at_utc": dt.datetime(2020, 4, 5, 12),
    "occurred_at_utc_offset": "-06:00", "state": "AL", "injuries": 0, "fatalities": 0, "record_status": "confirmed",
    "source_system": "ncei_storm_events", "is_surveyed_track": False}


def fact_of(spark, *changes):
    return spark.createDataFrame([tuple((SOUND | change).values()) for change in changes], FACT_SCHEMA)


def published(folder):
    return sorted(e["eventKey"] for n in os.listdir(f"{folder}/events") if n.endswith(".json")
                  for e in json.load(open(f"{folder}/events/{n}"))["events"])


def test_each_event_is_published_or_set_aside(spark, scratch):
    fact = fact_of(
        spark, {}, {}, {"event_key": "b", "narrative": "x"}, {"event_key": "b"}, {"event_key": "c", "state": "ZZ"},
        {"event_key": "c", "injuries": -1}, {"event_key": "d", "state": None}, {"event_key": None, "event_id": None},
        {"event_key": "e", "occurred_at": None, "begin_latitude": 99.0, "begin_longitude": 1.0},
        {"event_key": "f", "county": "X"}, {"event_key": "g", "end_location": "x"}, {"event_key": "g", "begin_location": "x"})
    found = {r.event_key: (r.reasons, r.row_count) for r in publish_with_quarantine(fact, scratch).collect()}
    assert found == {
        "b": (["conflict"], 2), "c": (["conflict", "domain", "non_negative"], 2), "d": (["not_null"], 1), None: (["not_null"], 1),
        "e": (["domain", "not_null"], 1), "g": (["conflict"], 2)}
    version = current_version(spark, scratch)
    assert published(version) == ["a", "f"] and audit_publication(spark, scratch).collect() == []
    aside = spark.read.parquet(f"{version}/set_aside")
    assert aside.count() == 9 and set(aside.columns) == {*FACT_COLUMN_NAMES, "reasons"}
    with pytest.raises(ShardBudgetExceeded):
        publish_with_quarantine(fact, scratch, max_bytes=100)
    assert current_version(spark, scratch) == version


def test_nothing_to_set_aside(spark, scratch):
    assert publish_with_quarantine(fact_of(spark, {}), scratch).collect() == []
    assert publish_with_quarantine(fact_of(spark), scratch).collect() == []
