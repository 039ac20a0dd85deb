"""Standing tables, refreshes over them, and the changes between two releases."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from eventmarts.operators.releases import release_changes
from eventmarts.plans import ingest
from eventmarts.plans import pipeline as P
from eventmarts.plans.refresh import StandingMarts, refresh, release_changes_job, replay_refreshes
from eventmarts.schemas import FACT_COLUMN_NAMES


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_raw_tables_are_replaced_or_added_to(spark, small, scratch):
    expected = rows_of(P.raw_confirmed(spark, small))
    for mode, times in (("overwrite", 1), ("append", 2), ("append", 3), ("overwrite", 1)):
        found = ingest.load_raw_confirmed_job(spark, small, mode, f"{scratch}/confirmed")
        assert rows_of(found) == sorted(expected * times, key=repr)
    for _ in range(2):
        found = ingest.load_raw_preliminary_job(spark, small, f"{scratch}/preliminary")
        assert rows_of(found) == rows_of(P.raw_preliminary(spark, small, P.raw_confirmed(spark, small)))


def test_refreshes_do_not_depend_on_earlier_ones(spark, small, scratch):
    details, reports = P.details(spark, small), P.reports(spark, small)
    times = ("2026-03-01T00:00:00", "2026-08-01T00:00:00", "2027-01-01T00:00:00")
    marts = StandingMarts.under(spark, f"{scratch}/standing")
    found = {row.refresh_at: row for row in replay_refreshes(marts, details, reports, times).collect()}
    assert list(found) == [dt.datetime.fromisoformat(t) for t in times]
    last = rows_of(marts.fact.read())
    for at in (times[1], times[1], times[2]):
        refresh(marts, details, reports, at)
        row = found[dt.datetime.fromisoformat(at)]
        fact = marts.fact.read()
        assert (marts.raw_confirmed.read().count(), marts.raw_preliminary.read().count(), fact.count()) == tuple(row)[1:4]
        assert fact.where("record_status = 'preliminary'").count() == row.admitted_reports
    assert rows_of(marts.fact.read()) == last


def plainly(earlier, later, columns):
    keys = {row[0] for row in earlier + later}
    for key in keys:
        old, new = ({row for row in rows if row[0] == key} for rows in (earlier, later))
        if old != new:
            change = "added" if not old else "withdrawn" if not new else "revised"
            differ = [c for i, c in enumerate(columns) if {row[i] for row in old} != {row[i] for row in new}]
            yield key, change, differ if change == "revised" else []


def test_changes_between_releases(spark):
    random.seed(8)
    schema = "event_key string, a string, b double, c int"

    def release():
        return [(random.choice([None, *"abcdefghijkl"]), random.choice([None, "", "x"]), random.choice([None, 0.5]),
                 random.choice([1, None])) for _ in range(14)]

    for _ in range(4):
        earlier, later = release(), release()
        later += earlier[:9]
        old, new = (spark.createDataFrame(rows, schema) for rows in (earlier, later))
        assert rows_of(release_changes(old, new)) == sorted(plainly(earlier, later, old.columns), key=repr)
        swap = {"added": "withdrawn", "withdrawn": "added", "revised": "revised"}
        assert rows_of(release_changes(new, old)) == sorted(
            [(k, swap[change], differ) for k, change, differ in rows_of(release_changes(old, new))], key=repr)
        assert release_changes(old, old.union(old)).collect() == []


def test_changes_over_a_year(spark, small):
    found = release_changes_job(spark, small).collect()
    assert {"added", "revised"} <= {row.change for row in found}
    assert all((row.change == "revised") == bool(row.changed_columns) for row in found)
    order = {name: i for i, name in enumerate(FACT_COLUMN_NAMES)}
    assert all([order[c] for c in row.changed_columns] == sorted(order[c] for c in row.changed_columns) for row in found)
