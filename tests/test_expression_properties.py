"""Period and week expressions against plain-Python versions on generated times."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.functions import expressions as X

TIMES = st.datetimes(min_value=dt.datetime(2025, 12, 1), max_value=dt.datetime(2026, 8, 31))
PAIRS = st.lists(st.tuples(TIMES, TIMES), min_size=1, max_size=200)


def hours_24_period(a: dt.datetime, b: dt.datetime) -> int:
    seconds = (b - a).total_seconds()
    hours = math.floor(seconds / 3600) if seconds >= 0 else math.ceil(seconds / 3600)
    return 1 if hours <= 0 else math.ceil(hours / 24)


def calendar_period(a: dt.datetime, b: dt.datetime) -> int:
    days = (b.date() - a.date()).days
    return 1 if days <= 0 else days


def sunday_before(t: dt.datetime) -> dt.date:
    d = t.date()
    return d - dt.timedelta(days=d.weekday() + 1)


@settings(max_examples=15, deadline=None)
@given(PAIRS)
def test_periods_match_plain_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = df.select("a", "b", X.period_24h("a", "b").alias("h"), X.period_calendar("a", "b").alias("d")).collect()
    for r in got:
        assert r["h"] == hours_24_period(r["a"], r["b"])
        assert r["d"] == calendar_period(r["a"], r["b"])


@settings(max_examples=10, deadline=None)
@given(st.lists(TIMES, min_size=1, max_size=200))
def test_week_label_matches_plain_python(spark, times):
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    for r in df.select("t", X.week_label("t").alias("w"), X.month_start("t").alias("m")).collect():
        assert r["w"] == sunday_before(r["t"])
        assert r["w"].weekday() == 6
        assert r["m"] == r["t"].date().replace(day=1)
