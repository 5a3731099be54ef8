"""Column functions: strict parsing, calendar keys, tip ratio, month lag."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.functions.calendar import calendar_parts, hour_start, lagged_month
from tripflow.functions.money import tip_ratio
from tripflow.functions.text import parse_double, parse_int, payment_kind
from tripflow.functions.timeparse import parse_wallclock

# Made-up pickup texts: valid, impossible and wrongly laid out times.
TIMES = [
    ("2024-01-07 08:05:00", dt.datetime(2024, 1, 7, 8, 5)),
    ("2024-02-29 12:00:00", dt.datetime(2024, 2, 29, 12)),
    ("2023-02-29 12:00:00", None),
    ("2010-13-45 25:61:00", None),
    ("0000-00-00 00:00:00", None),
    ("0000-01-01 00:00:00", None),
    ("0001-01-01 00:00:00", dt.datetime(1, 1, 1)),
    ("2010-12-01T08:46:46", None),
    ("2010-11-19 01:34:04.0", None),
    ("  2010-12-08 23:43:49 ", None),
    ("11/05/2010 08:15:00", None),
    ("２０１０-11-05 08:00:00", None),
    ("", None),
    ("junk", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_wallclock_is_strict_and_zone_free(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIMES], "s string")
        got = [r.p for r in df.select(parse_wallclock(F.col("s")).alias("p")).collect()]
        assert got == [e for _, e in TIMES]
        dst = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-01-15 12:30:00",)], "s string")
        hours = [r.h for r in dst.select(F.hour(parse_wallclock(F.col("s"))).alias("h")).collect()]
        assert hours == [2, 12]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_numbers_from_text(spark):
    # Made-up number texts as old CSV files write them.
    rows = [(" 1.5 ",), ("N/A",), ("",), (None,), ("+3",), ("-0",), ("1e5",), ("NaN",), ("12",), ("\t7\n",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(parse_double(F.col("s")).alias("d"), parse_int(F.col("s")).alias("i")).collect()
    assert [r.d for r in got] == [1.5, None, None, None, 3.0, -0.0, None, None, 12.0, 7.0]
    assert [r.i for r in got] == [None, None, None, None, 3, 0, None, None, 12, 7]


def test_payment_kinds(spark):
    # Made-up payment codes in the spellings old files use.
    codes = ["CASH", "Cash", "CSH", " Cas ", "CRD", "Credit", "cre", "No Charge", "noc", "Dispute", "DIS", None, "UNK", ""]
    df = spark.createDataFrame([(c,) for c in codes], "s string")
    got = [r.k for r in df.select(payment_kind(F.col("s")).alias("k")).collect()]
    assert got == ["cash"] * 4 + ["card"] * 3 + ["no_charge"] * 2 + ["dispute"] * 2 + ["unknown", "other", "other"]


def test_calendar_parts_and_tip_ratio(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 7, 8, 59, 59), 2.0, 10.0), (dt.datetime(2024, 1, 13, 23, 0), 1.0, 0.0),
         (dt.datetime(2024, 2, 29, 12, 0), 1.0, -10.0), (None, None, 5.0)],
        "t timestamp_ntz, tip double, fare double",
    )
    parts = calendar_parts(F.col("t"))
    got = df.select(*[v.alias(k) for k, v in parts.items()], tip_ratio(F.col("tip"), F.col("fare")).alias("r"),
                    hour_start(F.col("t")).alias("h")).collect()
    assert [(r.year, r.month, r.day, r.hour, r.dow) for r in got[:3]] == [(2024, 1, 7, 8, 1), (2024, 1, 13, 23, 7), (2024, 2, 29, 12, 5)]
    assert [r.r for r in got] == [0.2, None, -0.1, None]
    assert got[0].h == dt.datetime(2024, 1, 7, 8, 0) and got[3].h is None


def test_lagged_month_crosses_year_end(spark):
    df = spark.createDataFrame([(dt.datetime(2011, 1, 1),), (dt.datetime(2024, 4, 30, 23, 59),)], "d timestamp_ntz")
    got = [r.m for r in df.select(lagged_month(F.col("d")).alias("m")).collect()]
    assert got == [dt.date(2010, 11, 1), dt.date(2024, 2, 1)]


def test_wallclock_arithmetic_ignores_daylight_saving(spark):
    from tripflow.functions.calendar import micros_between, wallclock_from_micros, wallclock_literal, wallclock_micros
    from tripflow.streaming.sources import event_time, wallclock

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 1, 35, 29, 250000), dt.datetime(2024, 3, 10, 2, 5, 58)),
             (dt.datetime(2024, 11, 3, 1, 30), dt.datetime(2024, 11, 3, 1, 45))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        got = df.select(
            micros_between(F.col("a"), F.col("b")).alias("us"),
            wallclock_from_micros(wallclock_micros(F.col("b"))).alias("back"),
            wallclock(event_time(F.col("b"))).alias("round"),
            wallclock_literal(dt.datetime(2024, 3, 10, 2, 30)).alias("lit"),
        ).collect()
        assert [r.us for r in got] == [1_828_750_000, 900_000_000]
        assert [r.back for r in got] == [dt.datetime(2024, 3, 10, 2, 5, 58), dt.datetime(2024, 11, 3, 1, 45)]
        assert [r.round for r in got] == [r.back for r in got]
        assert got[0].lit == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
