"""Value-level cases of the cleaning expressions, in several session zones."""

from __future__ import annotations

import datetime as dt

import pytest

from eventmarts import functions as E

ZONES = ("UTC", "America/Chicago", "Asia/Tokyo", "Pacific/Kiritimati")


@pytest.fixture(params=ZONES)
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


LOCAL_CASES = [
    ("05-Apr-68 14:30:00", None, "1968-04-05T14:30:00-06:00"),
    ("26-MAR-23 17:15:00", "EST-5", "2023-03-26T17:15:00-05:00"),
    ("9-oct-11 03:04:59", "MST-7", "2011-10-09T03:04:59-07:00"),
    ("10-MAR-19 02:15:30", "CST", "2019-03-10T02:15:30-06:00"),
    ("29-Feb-16 00:00:00", "GMT", "2016-02-29T00:00:00-06:00"),
    ("31-Dec-26 23:59:59", "PST-8", "2026-12-31T23:59:59-08:00"),
    ("01-Jan-27 00:00:00", "PST-8", "1927-01-01T00:00:00-08:00"),
    ("7/4/1976 9:8:7", "hst", "1976-07-04T09:08:07-10:00"),
    ("1-jan-50 1:2:3 CST", "UNK", "1950-01-01T01:02:03-06:00"),
    ("\t 18-Nov-94 21:40:00\r\n", "EDT", "1994-11-18T21:40:00-04:00"),
    ("31-Jun-13 10:00:00", "EST", None),
    ("18-Nov-94 24:00:00", "EST", None),
    ("18-Nov-94 21:40:60", "EST", None),
    ("noon", "CST", None),
    ("", "CST", None),
    (None, "CST", None),
]


def test_local_times(zoned):
    df = zoned.createDataFrame(LOCAL_CASES, "t string, z string, want string")
    got = E.with_local_time_text(df, "t", "z", "got").collect()
    assert [(r.t, r.z, r.got) for r in got] == [(t, z, w) for t, z, w in LOCAL_CASES]


OFFSET_CASES = [
    ("cst-6", "-06:00"), ("\tAST-4 ", "-04:00"), ("SST-11", "-11:00"), ("ChST+10", "+10:00"), ("Q-99", "-99:00"),
    ("edt", "-04:00"), ("AST", "-04:00"), ("EST", "-05:00"), ("CDT", "-05:00"), (" CST", "-06:00"), ("MDT", "-06:00"),
    ("MST", "-07:00"), ("pdt", "-07:00"), ("PST", "-08:00"), ("AKST", "-09:00"), ("HST", "-10:00"),
    ("GMT", "-06:00"), ("UNK", "-06:00"), ("-5", "-06:00"), ("", "-06:00"), (None, "-06:00"),
]


def test_utc_offsets(spark):
    df = spark.createDataFrame(OFFSET_CASES, "z string, want string")
    assert [(r.want, r.got) for r in df.select("want", E.utc_offset("z").alias("got")).collect()] == [
        (w, w) for _, w in OFFSET_CASES
    ]


DAMAGE_CASES = [
    ("1.5K", 1500.0), ("2M", 2e6), ("1.50B", 1.5e9), ("2.00B", 2e9), ("UNK", None), ("unknown", None),
    (" 2.5m ", 2.5e6), ("1,250K", 1.25e6), ("K", None), ("0", 0.0), ("0.00K", 0.0), ("nan", None),
    ("1_0K", None), ("2.5 K", 2500.0), ("1.005K", 1004.9999999999999), ("", None), (None, None),
    ("inf", None), ("1e3K", 1e6),
]


def test_damage(spark):
    df = spark.createDataFrame(DAMAGE_CASES, "d string, want double")
    assert [r.got for r in df.select(E.damage_usd("d").alias("got")).collect()] == [w for _, w in DAMAGE_CASES]


NUMERIC_CASES = [
    ("12.5", 12.5, 13), ("2.5", 2.5, 3), ("-2.5", -2.5, -3), ("-1", -1.0, -1), ("1.0", 1.0, 1), (" 7 ", 7.0, 7),
    ("N/A", None, None), ("nan", None, None), ("inf", None, None), ("1_0", None, None), ("1d", None, None),
    ("", None, None), (None, None, None), ("3e10", 3e10, None), (".5", 0.5, 1), ("1.", 1.0, 1),
]


def test_numbers(spark):
    df = spark.createDataFrame(NUMERIC_CASES, "t string, d double, i int")
    got = df.select(E.as_double("t").alias("d"), E.as_int("t").alias("i")).collect()
    assert [(r.d, r.i) for r in got] == [(d, i) for _, d, i in NUMERIC_CASES]


UTC_CASES = [
    ("2026-04-01T01:46:00Z", dt.datetime(2026, 4, 1, 1, 46)),
    ("202604021535", dt.datetime(2026, 4, 2, 15, 35)),
    ("2026-01-01T05:17:00-05:00", dt.datetime(2026, 1, 1, 10, 17)),
    ("2026-05-17 23:08:41+00", dt.datetime(2026, 5, 17, 23, 8, 41)),
    ("2026-05-17 23:08-07", dt.datetime(2026, 5, 18, 6, 8)),  # an offset may be hours alone
    ("2026/06/30 07:05", dt.datetime(2026, 6, 30, 7, 5)),
    ("2026/6/3 7:05:09", dt.datetime(2026, 6, 3, 7, 5, 9)),
    ("2026-11-30", dt.datetime(2026, 11, 30)),
    ("2026-10-25T01:59:59", dt.datetime(2026, 10, 25, 1, 59, 59)),
    ("2026-07-01T00:10:00.25+0530", dt.datetime(2026, 6, 30, 18, 40, 0, 250000)),
    ("20260402 1535", None),  # compact, but with a space: not one of the feed's formats
    ("2026-06-31T01:00:00Z", None),
    ("yesterday", None),
    ("", None),
    (None, None),
]


def test_utc_times(zoned):
    df = zoned.createDataFrame([(t,) for t, _ in UTC_CASES], "v string")
    got = E.with_utc_instant(df, "v", "u").select(E.utc_iso_text("u").alias("u")).collect()
    want = [None if w is None else w.isoformat() + "+00:00" for _, w in UTC_CASES]
    assert [r.u for r in got] == want


def test_split_and_format(zoned):
    df = zoned.createDataFrame(
        [("2023-03-26T17:15:00-06:00",), ("2020-01-01T14:30:00-06:00",), ("2020-01-01T14:30:00-99:00",), (None,)],
        "s string",
    )
    local, utc, offset = E.split_event_time("s")
    rows = df.select(
        E.format_event_time(local, offset).alias("text"), E.utc_iso_text(utc).alias("utc"), offset.alias("o"),
    ).collect()
    assert [(r.text, r.utc, r.o) for r in rows] == [
        ("2023-03-26T17:15:00-06:00", "2023-03-26T23:15:00+00:00", "-06:00"),
        ("2020-01-01T14:30:00-06:00", "2020-01-01T20:30:00+00:00", "-06:00"),
        ("2020-01-01T14:30:00-99:00", "2020-01-05T17:30:00+00:00", "-99:00"),
        (None, None, None),
    ]


def test_ratings_and_states(spark):
    df = spark.createDataFrame(
        [(" EF1", "ALABAMA"), ("ef2", "al"), ("F3 ", "South Dakota"), ("EFU", " IOWA"), ("EF", None),
         ("F6", "AL"), ("EF-2", "FLORIDA"), ("", "Texas"), (None, "texas")],
        "r string, s string",
    )
    rows = df.select(E.rating_code("r").alias("r"), E.state_code("s").alias("s")).collect()
    assert [r.r for r in rows] == ["EF1", "EF2", "F3", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown",
                                   "Unknown"]
    assert [r.s for r in rows] == ["AL", "al", "SD", " IOWA", None, "AL", "FLORIDA", "TX", "TX"]


def test_report_identity_laws(spark):
    # Made-up report lines for the test.
    rows = [
        ("2026-08-09T19:02:00Z", "QQX", "TORNADO", "Elmfork", "Dunmore", "KS", "38.4", "-97.9", "Barn lost", "Spotter"),
        (" 2026-08-09T19:02:00Z ", "QQX", "TORNADO", "Elmfork", "Dunmore", "KS", "38.4", "-97.9", "Barn lost", "Public"),
        ("2026-08-09T19:02:00Z", "QQX", "TORNADO", "Elmfork", "Dunmore", "KS", "38.4", "-97.9", "Barn moved", "Public"),
        ("2026-08-09T19:02Z", "QQX", "TORNADO", "Elmfork", "Dunmore", "KS", "38.4", "-97.9", "Barn lost", "Public"),
        (None, None, None, None, None, None, None, None, None, None),
        ("", "", "", "", "", "", "", "", "", ""),
    ]
    cols = "valid string, wfo string, typetext string, city string, county string, state string, lat string, " \
           "lon string, remark string, source string"
    ids = [r.id for r in spark.createDataFrame(rows, cols).select(E.report_id().alias("id")).collect()]
    assert ids[0] == ids[1]
    assert len({ids[0], ids[2], ids[3]}) == 3
    assert ids[4] == ids[5]
    import hashlib
    text = "|".join(["2026-08-09T19:02:00Z", "QQX", "TORNADO", "Elmfork", "Dunmore", "KS", "38.4", "-97.9", "Barn lost"])
    assert ids[0] == "iem_lsr_" + hashlib.sha1(text.encode()).hexdigest()[:16]
