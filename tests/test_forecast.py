"""Revenue forecasts against the month that followed, and on hand-built rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from cohortlens import TableSet
from cohortlens.functions.filters import valid_traffic
from cohortlens.plans import forecast
from tests.builders import conversion, make_tables, ts

JUNE = dt.date(2026, 6, 1)


def test_forecast_comes_close_to_the_next_month(spark):
    tables = TableSet(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    expected = forecast.forecast_daily_revenue(tables, JUNE, 30).groupBy("advertiser_id").agg(F.sum("expected_revenue"))
    expected = dict(map(tuple, expected.collect()))
    june = valid_traffic(tables.table("log_conversions")).filter("log_created >= '2026-06-01'").dropDuplicates(["log_id"])
    actual = {k: float(v or 0) for k, v in june.groupBy("advertiser_id").agg(F.sum("revenues_usd")).collect()}
    total = sum(actual.values())
    assert abs(sum(expected.values()) - total) < 0.15 * total
    assert sum(abs(expected.get(k, 0) - actual.get(k, 0)) for k in expected.keys() | actual.keys()) < 0.25 * total


def test_every_tenant_has_a_number_for_every_day(spark):
    rows = [
        conversion(log_id=1, advertiser_id=1, revenues_usd=None, log_created=ts("2026-05-30 10:00:00")),
        conversion(log_id=2, advertiser_id=2, revenues_usd=6, log_created=ts("2026-05-29 10:00:00")),
        conversion(log_id=2, advertiser_id=2, revenues_usd=6, log_created=ts("2026-05-29 10:00:00")),
        conversion(log_id=3, advertiser_id=2, revenues_usd=-3, log_created=ts("2026-05-31 23:59:59")),
        conversion(log_id=4, advertiser_id=3, revenues_usd=9, log_created=ts("2026-06-01 00:00:00")),
    ]
    found = forecast.forecast_daily_revenue(make_tables(spark, log_conversions=rows), JUNE, 30).collect()
    days = [JUNE + dt.timedelta(days=k) for k in range(30)]
    # Three revenue dollars over the three days since the first sale.
    assert sorted(map(tuple, found)) == [(1, d, 0.0) for d in days] + [(2, d, 1.0) for d in days]
    assert forecast.forecast_daily_revenue(make_tables(spark), JUNE, 30).count() == 0


def test_weights_follow_trend_and_weekday():
    week = np.array([1, 1, 1, 1, 1, 2, 2]) * 7 / 9
    flat = forecast.day_weights(np.tile(week, 12) * 5, 0, 7)
    assert np.allclose(flat, week, atol=0.05)
    rising = forecast.day_weights(100.0 + np.arange(84), 3, 14)
    assert 1.2 < rising.mean() < 1.3
    assert forecast.day_weights(-np.ones(84), 0, 3).tolist() == [1, 1, 1]
