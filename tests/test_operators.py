"""Operators on small hand-built tables, with the edge cases the feeds produce."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventmarts.operators import conform as C
from eventmarts.operators import rollups as R
from eventmarts.operators.ordering import order_for_publication
from eventmarts.schemas import FACT_SCHEMA, RAW_CONFIRMED_COLUMNS, RAW_PRELIMINARY_SCHEMA
from eventmarts.sources.intensity import intensity_dimension
from eventmarts.sources.preliminary import dedup_reports, filter_preliminary_scope, with_report_ids


def confirmed(spark, rows):
    """Raw confirmed rows from (event_id, state, county, occurred_at, rating, injuries)."""
    full = []
    for event_id, state, county, occurred_at, rating, injuries in rows:
        values = dict.fromkeys(RAW_CONFIRMED_COLUMNS)
        values.update(event_id=event_id, event_type="Tornado", state=state, county=county, occurred_at=occurred_at,
                      tor_f_scale=rating, injuries_direct=injuries, source_url="u")
        full.append(tuple(values[c] for c in RAW_CONFIRMED_COLUMNS))
    schema = ", ".join(f"{c} {'double' if c.endswith('_usd') else 'string'}" for c in RAW_CONFIRMED_COLUMNS)
    return spark.createDataFrame(full, schema)


def preliminary(spark, rows):
    """Raw preliminary rows from (report_id, valid_at, state, county)."""
    full = [(rid, valid, "TORNADO", state, county, "city", "src", "remark", 1.0, 2.0, "BMX", None, None, "u",
             dt.datetime(2027, 1, 1)) for rid, valid, state, county in rows]
    return spark.createDataFrame(full, RAW_PRELIMINARY_SCHEMA)


def fact_of(spark, c_rows, p_rows):
    return C.build_event_fact(confirmed(spark, c_rows), preliminary(spark, p_rows), intensity_dimension(spark))


def test_fact_contract_and_cutoff(spark):
    c_rows = [
        ("1", "AL", "Houston", "2023-03-26T17:15:00-06:00", "EF2", "2"),
        ("2", "TX", "Example", "2024-01-15T14:53:00-06:00", " ef3", "x"),
        ("3", "AL", "Geneva", None, "EFU", None),
    ]
    p_rows = [
        ("at", "2024-01-15T20:53:00+00:00", "AL", "Houston"),
        ("after", "2024-01-15T20:53:01+00:00", "AL", "Houston"),
        ("before", "2024-01-01T00:00:00+00:00", "TX", "Example"),
    ]
    fact = fact_of(spark, c_rows, p_rows)
    assert [(f.name, f.dataType) for f in fact.schema.fields] == [(f.name, f.dataType) for f in FACT_SCHEMA.fields]
    rows = {r.event_key: r for r in fact.collect()}
    assert set(rows) == {"ncei_storm_events:1", "ncei_storm_events:2", "ncei_storm_events:3", "iem_lsr:after"}
    assert rows["ncei_storm_events:2"].rating_code == "EF3" and rows["ncei_storm_events:2"].injuries == 0
    assert rows["ncei_storm_events:3"].rating_code == "Unknown" and rows["ncei_storm_events:3"].occurred_at is None
    assert rows["ncei_storm_events:1"].occurred_at_utc == dt.datetime(2023, 3, 26, 23, 15)
    assert rows["iem_lsr:after"].intensity_class == "Preliminary report"
    assert rows["iem_lsr:after"].is_dixie_cohort and rows["iem_lsr:after"].is_alabama


def test_no_confirmed_time_admits_nothing(spark):
    fact = fact_of(spark, [("1", "AL", "X", None, "F1", "0")], [("r", "2026-01-01T00:00:00+00:00", "AL", "X")])
    assert [r.record_status for r in fact.collect()] == ["confirmed"]


def test_rollups_edge_cases(spark):
    c_rows = [
        ("1", "AL", "Alpha", "2011-04-27T16:43:00-06:00", "F3", "5"),
        ("2", "AL", "Alpha", "2011-04-27T16:44:00-06:00", "EF3", "1"),
        ("3", "AL", "Beta", "2011-04-28T10:00:00-06:00", "EFU", "0"),
        ("4", "AL", None, "2012-12-31T23:30:00-06:00", "EF0", "0"),
        ("5", "AL", None, "2012-05-01T00:00:00-06:00", "EF4", "0"),
        ("6", "TX", "Gamma", "2012-05-01T00:00:00-06:00", "EF4", "0"),
        ("6", "TX", "Gamma", "2012-05-01T00:00:00-06:00", "EF4", "0"),
    ]
    p_rows = [("p1", "2013-02-01T00:00:00+00:00", "AL", "Delta")]
    fact = fact_of(spark, c_rows, p_rows)
    county = {(r.state, r.county): r for r in R.county_impact(fact).collect()}
    assert county[("AL", "Alpha")].max_rating == "F3"
    assert county[("AL", "Alpha")].injuries == 6 and county[("AL", "Alpha")].significant_tornadoes == 2
    assert county[("AL", "Beta")].max_rating is None
    assert county[("AL", "Delta")].injuries is None and county[("AL", "Delta")].preliminary_tornado_reports == 1
    assert county[("AL", None)].confirmed_tornadoes == 2
    annual = {r.year: tuple(r)[1:] for r in R.annual_counts(fact).collect()}
    assert annual == {2011: (3, 0, 2), 2012: (2, 0, 1), 2013: (0, 1, 0)}
    seasons = {(r.region, r.month): tuple(r)[3:] for r in R.monthly_seasonality(fact).collect()}
    assert seasons[("tornado", "May")] == (2, 0, 2)
    assert seasons[("dixie", "Apr")] == (3, 0, 2) and seasons[("alabama", "Apr")] == (3, 0, 2)
    index = [(r.year, r["count"]) for r in R.event_year_index(fact).collect()]
    assert index == [(2013, 1), (2012, 4), (2011, 3)]


def test_event_coverage_ties_and_empty(spark):
    c_rows = [
        ("b", "AL", "X", "2024-01-15T14:53:00-06:00", "F1", "0"),
        ("a", "AL", "X", "2024-01-15T15:53:00-05:00", "F1", "0"),
    ]
    fact = fact_of(spark, c_rows, [])
    row = R.event_coverage(fact).collect()[0]
    assert row.confirmed_through == "2024-01-15T15:53:00-05:00"
    assert (row.preliminary_from, row.preliminary_through, row.preliminary_count) == (None, None, 0)


def test_order_for_publication_matches_brute_force(spark):
    c_rows = [(str(i), "AL", "X", f"20{10 + i % 3}-0{1 + i % 9}-1{i % 10}T1{i % 10}:00:00-06:00", "F1", "0")
              for i in range(60)]
    c_rows += [("dup", "AL", "X", "2011-01-01T00:00:00-06:00", "F1", "0")] * 3
    c_rows += [("nul", "AL", "X", None, "F1", "0")]
    fact = fact_of(spark, c_rows, [])
    got = [(r.year, r.position, r.event_key) for r in order_for_publication(fact).collect()]
    rows = fact.select(F.year("occurred_at").alias("y"), "occurred_at_utc", "event_key").collect()
    want = []
    for year in {r.y for r in rows}:
        members = sorted((r for r in rows if r.y == year),
                         key=lambda r: (r.occurred_at_utc is None, -(r.occurred_at_utc.timestamp()
                                        if r.occurred_at_utc else 0), r.event_key))
        want += [(year, i + 1, r.event_key) for i, r in enumerate(members)]
    def key(t):
        return t[0] is None, t[0] or 0, t[1]

    assert sorted(got, key=key) == sorted(want, key=key)


def test_dedup_last_arrival_wins(spark):
    # Made-up landed report lines for the test.
    lines = [
        ("f1", 1, dt.datetime(2026, 1, 2), "2026-01-01T00:00:00Z", "TORNADO", "AL", "C", "T", "Spotter", "r", "1",
         "2", "BMX", None, None, "E"),
        ("f2", 5, dt.datetime(2026, 1, 3), "2026-01-01T00:00:00Z", "TORNADO", "AL", "C", "T", "Public", "r", "1",
         "2", "BMX", None, "M", None),
        ("f2", 6, dt.datetime(2026, 1, 3), "2026-01-01T00:00:00Z", "TORNADO", "AL", "C", "T", "Media", "r2", "1",
         "2", "BMX", None, None, None),
        ("f3", 1, dt.datetime(2026, 1, 3), "2026-01-01T00:00:00Z", " TORNADO", "AL", "C", "T", "x", "r", "1",
         "2", "BMX", None, None, None),
        ("f3", 2, dt.datetime(2026, 1, 3), "junk", "TORNADO", "AL", "C", "T", "x", "r", "1", "2", "BMX", None,
         None, None),
        ("f3", 3, dt.datetime(2026, 1, 3), "2026-01-01T00:00:00Z", "Tornado", "MO", "C", "T", "x", "r", "1",
         "2", "BMX", None, None, None),
    ]
    schema = ("file_name string, line_number bigint, landed_at timestamp_ntz, valid string, typetext string, "
              "state string, county string, city string, source string, remark string, lat string, lon string, "
              "wfo string, mag string, qualifier string, qualify string")
    df = spark.createDataFrame(lines, schema)
    for order in (df, df.orderBy(F.desc("line_number")).repartition(3)):
        latest = dedup_reports(with_report_ids(filter_preliminary_scope(order))).collect()
        assert sorted((r.source, r.remark) for r in latest) == [("Media", "r2"), ("Public", "r")]
