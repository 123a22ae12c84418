"""Properties that hold for any input: bounds, totals, lookups and plan shape."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens import TableSet
from cohortlens.functions.expressions import day_of, week_label
from cohortlens.functions.filters import of_types, valid_traffic
from cohortlens.plans import activity, cohorts, engagement, jobs, quality
from tests.oracle import normalise

P = jobs.default_params()


@pytest.fixture(scope="module")
def tables(spark):
    return TableSet(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_payers_never_exceed_users(tables):
    out = activity.daily_active_users_all_tenants(tables)
    assert out.filter(F.col("paying_users") > F.col("users")).count() == 0


def test_last_running_sum_equals_cohort_total(tables):
    curve = cohorts.install_ltv_curve(tables, P)
    last = curve.groupBy("site_id", "install_publisher_id", "date").agg(
        F.max_by("revenues_cum", "cohort_interval_day").alias("cum"), F.first("revenues_total").alias("total")
    )
    bad = last.filter(F.abs(F.coalesce("cum", F.lit(0.0)) - F.coalesce("total", F.lit(0.0))) > 1e-6)
    assert bad.count() == 0


def test_lookups_keep_row_counts(tables):
    # Names are looked up after aggregation; a report has one row per group key.
    out = activity.monthly_active_users(tables, P)
    keys = ["date", "site_id", "install_publisher_id", "install_ad_network_id"]
    assert out.count() == out.select(*keys).distinct().count()


def test_repartitioning_changes_nothing(spark, tables):
    shuffled = tables.with_table("log_conversions", tables.table("log_conversions").repartition(13))
    a = normalise(tuple(r) for r in cohorts.reengagement_value_curve(tables, P).collect())
    b = normalise(tuple(r) for r in cohorts.reengagement_value_curve(shuffled, P).collect())
    assert a == b


@pytest.mark.parametrize(
    "approx, keys, period",
    [
        (activity.approx_daily_active_users, ["advertiser_id", "date", "site_id"], "date"),
        (activity.approx_weekly_active_users, ["advertiser_id", "week", "site_id"], "week"),
        (activity.approx_publisher_reach, ["install_publisher_id"], None),
    ],
)
def test_approximate_users_within_bound(tables, approx, keys, period):
    rows = of_types(valid_traffic(tables.table("log_conversions")), ("install", "open", "event"))
    if period == "date":
        rows = rows.withColumn("date", day_of("log_created"))
    elif period == "week":
        rows = rows.withColumn("week", week_label("log_created"))
    exact = rows.groupBy(*keys).agg(
        F.count_distinct("install_id_unique1").alias("exact"), F.count("install_id_unique1").alias("ids")
    )
    est = approx(tables)
    joined = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys], "full")
    assert joined.filter(est["users"].isNull() | exact["exact"].isNull()).count() == 0
    too_far = joined.filter(
        (F.abs(F.col("users") - F.col("exact")) > F.greatest(F.lit(2.0), F.col("exact") * 0.03))
        | (F.col("users") > F.col("ids"))
    )
    assert too_far.count() == 0


def test_approximate_monthly_users_and_payers_within_bound(tables):
    rows = of_types(valid_traffic(tables.table("log_conversions")), ("install", "open", "event"))
    exact = rows.groupBy("advertiser_id", F.trunc(F.to_date("log_created"), "month").alias("month")).agg(
        F.count_distinct("install_id_unique1").alias("u"),
        F.count_distinct(F.when(F.col("revenues_usd") > 0, F.col("install_id_unique1"))).alias("p"),
    )
    est = activity.approx_monthly_active_users(tables)
    joined = est.join(exact, ["advertiser_id", "month"], "full")
    assert joined.filter(F.col("users").isNull() | F.col("u").isNull()).count() == 0
    for est_col, exact_col in (("users", "u"), ("paying_users", "p")):
        far = joined.filter(F.abs(F.col(est_col) - F.col(exact_col)) > F.greatest(F.lit(2.0), F.col(exact_col) * 0.03))
        assert far.count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda t: activity.daily_active_users(t, P),
        lambda t: cohorts.install_ltv_curve(t, P),
        lambda t: cohorts.reengagement_value_curve(t, P),
        lambda t: quality.lookup_miss_counts(t),
    ],
)
def test_plans_push_filters_without_python_or_cartesian(tables, build):
    plan = _plan(build(tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [" in plan


def test_tenant_and_window_reach_the_scan(spark, tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(activity.daily_active_users(tables, P))
    assert "EqualTo(advertiser_id,117)" in plan
    assert "GreaterThanOrEqual(log_created,2026-04-01T00:00)" in plan
    assert "Expand" not in plan  # distinct counts without row expansion


@pytest.mark.parametrize("report", [engagement.reengagement_touch_latency])
def test_whole_logs_are_reduced_before_they_are_grouped(tables, report):
    plan = report(tables, P)._jdf.queryExecution().optimizedPlan().toString()
    semi_join = plan.index("LeftSemi")
    assert "Aggregate" not in plan[semi_join:] and "Aggregate" in plan[:semi_join]
