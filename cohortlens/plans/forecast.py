"""Forecasts of daily revenue from the log."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.expressions import day_of, to_double
from cohortlens.functions.filters import valid_traffic
from cohortlens.plans.params import ts_literal

#: Whole weeks, so that every weekday counts alike: days that the trend is fitted on, and that set a tenant's level.
TREND_DAYS, LEVEL_DAYS = 84, 56


def day_weights(totals: np.ndarray, weekday: int, days: int) -> np.ndarray:
    """What each of the next ``days`` days brings, as a multiple of an average one of the last :data:`LEVEL_DAYS`.

    ``totals`` holds the revenue of all past days in order, ``weekday`` the
    number (0 to 6) of the first one. The mean of each weekday gives the
    week's pattern and a straight line through what it leaves the trend. Without any income to learn from, or
    with a trend that falls to nothing, all days weigh the same.
    """
    at, ahead = np.arange(len(totals)), np.arange(len(totals), len(totals) + days)
    if len(totals) < 14:
        return np.ones(days)
    pattern = np.array([totals[(at + weekday) % 7 == k].mean() for k in range(7)])
    if pattern.min() <= 0:
        return np.ones(days)
    pattern /= pattern.mean()
    slope, base = np.polyfit(at, totals / pattern[(at + weekday) % 7], 1)
    level, line = (base + slope * at[-LEVEL_DAYS:]).mean(), base + slope * ahead
    if level <= 0 or line.min() <= 0:
        return np.ones(days)
    return line / level * pattern[(ahead + weekday) % 7]


def forecast_daily_revenue(tables, start: dt.date, days: int) -> DataFrame:
    """Expected revenue, less refunds, of each tenant for ``days`` days from ``start`` on.

    Only earlier rows are read; repeated ones count once. A tenant's own average
    day of the last weeks is carried on along the trend and weekly pattern of all
    tenants together, since single tenants have too few purchases to show either.
    """
    rows = valid_traffic(tables.table("log_conversions")).filter(F.col("log_created") < ts_literal(start))
    paid = rows.filter((F.col("revenues_usd") != 0) & (F.col("log_created") >= ts_literal(start - dt.timedelta(days=TREND_DAYS))))
    paid = paid.select("log_id", "advertiser_id", day_of("log_created").alias("date"), "revenues_usd").dropDuplicates(["log_id"])
    # At most TREND_DAYS rows.
    by_day = dict(map(tuple, paid.groupBy("date").agg(to_double(F.sum("revenues_usd"))).collect()))
    past = [start - dt.timedelta(days=k) for k in range(TREND_DAYS, 0, -1)]
    past = past[next((k for k, day in enumerate(past) if day in by_day), len(past)) :]
    weights = day_weights(np.array([by_day.get(day, 0.0) for day in past]), past[0].weekday() if past else 0, days)

    recent = F.when(F.col("date") >= F.lit(start - dt.timedelta(days=LEVEL_DAYS)), F.col("revenues_usd"))
    level = paid.groupBy("advertiser_id").agg((to_double(F.sum(recent)) / max(1, min(len(past), LEVEL_DAYS))).alias("level"))
    ahead = F.array(*[F.struct(F.lit(start + dt.timedelta(days=k)).alias("date"), F.lit(float(w)).alias("weight")) for k, w in enumerate(weights)])
    tenants = rows.select("advertiser_id").distinct().join(level, "advertiser_id", "left")
    return tenants.select("advertiser_id", "level", F.inline(ahead)).select(
        "advertiser_id", "date", F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0)).alias("expected_revenue")
    )
