"""Hand-built edge cases of windows, periods, publishers, payers and curves."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import expressions as X
from cohortlens.plans import activity, cohorts, engagement, jobs, quality, users
from tests.builders import conversion, make_tables, touch, ts

P = jobs.default_params()


def test_window_end_is_inclusive_day(spark):
    t = make_tables(
        spark,
        log_conversions=[
            conversion(log_id=1, install_id_unique1=1, log_created=ts("2026-04-30 23:59:59")),
            conversion(log_id=2, install_id_unique1=2, log_created=ts("2026-05-01 00:00:00")),
        ],
    )
    rows = activity.daily_active_users(t, P).collect()
    assert [(r["date"], r["daily_distinct_users"]) for r in rows] == [(dt.date(2026, 4, 30), 1)]


def test_horizons_differ_by_report(spark):
    # Activity on end + 30 days at midnight and one second later.
    rows = [
        conversion(log_id=1, log_type="open", opens=1, log_created=ts("2026-05-30 00:00:00")),
        conversion(log_id=2, log_type="open", opens=1, log_created=ts("2026-05-30 00:00:01")),
        conversion(log_id=3, log_type="install", installs=1, log_created=ts("2026-04-10 12:00:00")),
    ]
    t = make_tables(spark, log_conversions=rows)
    ltv = cohorts.lifetime_value(t, P).filter(F.col("install_interval_day") == 0)
    assert ltv.agg(F.sum("installs")).first()[0] == 1
    assert cohorts.lifetime_value(t, P).count() == 1  # both late opens share age 0 of the stored rows
    periods = {r["period"] for r in cohorts.cohort_revenue(t, P).collect()}
    late_period = (dt.date(2026, 5, 30) - dt.date(2026, 4, 10)).days
    assert late_period in periods  # only the midnight row reaches it
    retention = {r["period"] for r in cohorts.retention_24h(t, P).collect()}
    assert retention == {1}
    curve_ages = {r["cohort_interval_day"] for r in cohorts.install_ltv_curve(t, P).collect()}
    assert curve_ages == {0}


def test_cohort_revenue_takes_only_midnight_of_last_day(spark):
    rows = [
        conversion(log_id=1, log_type="install", installs=1),
        conversion(log_id=2, log_type="event", events=1, revenues_usd=2, log_created=ts("2026-05-30 00:00:00")),
        conversion(log_id=3, log_type="event", events=1, revenues_usd=3, log_created=ts("2026-05-30 00:00:01")),
    ]
    out = cohorts.cohort_revenue(make_tables(spark, log_conversions=rows), P)
    assert out.agg(F.sum("revenue")).first()[0] == pytest.approx(2.0)


def test_period_24h_truncates_hours_first(spark):
    base = dt.datetime(2026, 4, 1, 12, 0, 0)
    offsets = [-90, 0, 24 * 60 + 59, 25 * 60, 48 * 60 + 59, 49 * 60]
    df = spark.createDataFrame(
        [(base, base + dt.timedelta(minutes=m)) for m in offsets], "a timestamp_ntz, b timestamp_ntz"
    )
    got = [r[0] for r in df.select(X.period_24h("a", "b")).collect()]
    assert got == [1, 1, 1, 2, 2, 3]


def test_period_calendar_merges_days_zero_and_one(spark):
    a = dt.datetime(2026, 4, 10, 23, 0)
    days = [-1, 0, 1, 2]
    df = spark.createDataFrame([(a, a + dt.timedelta(days=d)) for d in days], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(X.period_calendar("a", "b")).collect()] == [1, 1, 1, 2]


def test_week_label_is_sunday_before_monday(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 1, 7),), (dt.datetime(2024, 1, 8),)], "t timestamp_ntz"
    )
    got = [r[0] for r in df.select(X.week_label("t")).collect()]
    assert got == [dt.date(2023, 12, 31), dt.date(2023, 12, 31), dt.date(2024, 1, 7)]


def test_month_boundary_counts_users_per_month(spark):
    rows = [
        conversion(log_id=i, log_type="open", log_created=ts(d))
        for i, d in enumerate(["2026-04-29 10:00:00", "2026-04-30 10:00:00", "2026-05-01 10:00:00"])
    ]
    params = jobs.default_params().with_window("2026-04-01", "2026-05-31")
    out = activity.monthly_active_users(make_tables(spark, log_conversions=rows), params).collect()
    assert sorted((r["date"], r["distinct_users"]) for r in out) == [
        (dt.date(2026, 4, 1), 1),
        (dt.date(2026, 5, 1), 1),
    ]


def test_effective_publishers_disagree_on_null(spark):
    df = spark.createDataFrame([(2, 4), (0, 4), (None, 4)], "re bigint, inst bigint")
    x01 = [r[0] for r in df.select(X.effective_publisher("re", "inst")).collect()]
    x02 = [r[0] for r in df.select(X.effective_publisher_strict("re", "inst")).collect()]
    assert x01 == [2, 4, 4]
    assert x02 == [2, 4, None]


def test_is_assist(spark):
    df = spark.createDataFrame([(1, 2), (2, 2), (1, 0), (None, 2)], "p bigint, a bigint")
    assert [r[0] for r in df.select(X.is_assist("p", "a")).collect()] == [True, False, False, False]


def test_payers_and_null_users(spark):
    rows = [
        conversion(log_id=1, log_type="event", install_id_unique1=7, revenues_usd=5),
        conversion(log_id=2, log_type="event", install_id_unique1=7, revenues_usd=-5),
        conversion(log_id=3, log_type="event", install_id_unique1=None, revenues_usd=3),
    ]
    r = activity.daily_active_users(make_tables(spark, log_conversions=rows), P).first()
    assert (r["daily_distinct_users"], r["daily_distinct_paying_users"]) == (1, 1)
    assert r["daily_revenue_sum"] == pytest.approx(3.0)


def test_daily_detail_groups_by_date_not_time(spark):
    rows = [
        conversion(log_id=1, log_type="open", log_created=ts("2026-04-10 01:00:00")),
        conversion(log_id=2, log_type="open", log_created=ts("2026-04-10 23:00:00")),
    ]
    out = activity.active_users_daily_detail(make_tables(spark, log_conversions=rows), P).collect()
    assert [(r["date"], r["distinct_users"]) for r in out] == [(dt.date(2026, 4, 10), 1)]


def test_weekly_report_keys_on_revenue_amount(spark):
    rows = [
        conversion(log_id=i, log_type="event", events=1, revenues_usd=v, log_created=ts(f"2026-04-0{7 + i} 10:00:00"))
        for i, v in enumerate([5, 5, 7])
    ]
    out = activity.weekly_active_users(make_tables(spark, log_conversions=rows), P).collect()
    assert sorted((r["revenues_usd"], r["weekly_users"], r["events"]) for r in out) == [(5.0, 1, 2), (7.0, 1, 1)]


def test_reengagement_running_sum_breaks_age_ties(spark):
    anchors = [
        conversion(log_id=10, log_type="open", is_reengagement=1, package_name=p, reengagement_id=10,
                   reengagement_interval_day=0, reengagement_publisher_id=2, revenues_usd=v,
                   reengagement_attributable_type="click")
        for p, v in (("a", 2), ("b", 3))
    ]
    anchors[1]["log_id"] = 11
    anchors[1]["reengagement_id"] = 11
    out = cohorts.reengagement_value_curve(make_tables(spark, log_conversions=anchors), P).collect()
    by_pkg = {r["package_name"]: r for r in out}
    assert by_pkg["a"]["revenues_cum"] == pytest.approx(2.0)
    assert by_pkg["b"]["revenues_cum"] == pytest.approx(5.0)
    assert {r["revenues_total"] for r in out} == {5.0}


def test_anchor_without_activity_gives_zero_row(spark):
    anchor = conversion(
        log_id=20, log_type="open", is_reengagement=1, reengagement_id=None, reengagement_publisher_id=2
    )
    out = cohorts.reengagement_value_curve(make_tables(spark, log_conversions=[anchor]), P).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["cohort_interval_day"], r["reengagements"], r["revenues"], r["revenues_cum"]) == (0, 0, 0.0, 0.0)


def test_two_install_rows_count_activity_twice(spark):
    rows = [
        conversion(log_id=1, log_type="install", installs=1),
        conversion(log_id=2, log_type="install", installs=1),
        conversion(log_id=3, log_type="event", events=1, revenues_usd=5, install_interval_day=1,
                   log_created=ts("2026-04-11 10:00:00")),
    ]
    out = cohorts.install_ltv_curve(make_tables(spark, log_conversions=rows), P)
    assert out.agg(F.sum("revenues")).first()[0] == pytest.approx(10.0)


def test_hidden_keys_keep_look_alike_rows(spark):
    rows = [
        conversion(log_id=1, log_type="open", install_id_unique1=1, install_ad_network_id=1),
        conversion(log_id=2, log_type="open", install_id_unique1=2, install_ad_network_id=2),
    ]
    out = activity.daily_active_users(make_tables(spark, log_conversions=rows), P).collect()
    assert len(out) == 2 and out[0].asDict() == out[1].asDict()


def test_first_purchase_ignores_revenue_before_install(spark):
    rows = [
        conversion(log_id=1, log_type="event", revenues_usd=4, log_created=ts("2026-04-09 10:00:00")),
        conversion(log_id=2, log_type="install", installs=1, log_created=ts("2026-04-10 12:00:00")),
        conversion(log_id=3, log_type="event", revenues_usd=2, log_created=ts("2026-04-17 09:00:00")),
        conversion(log_id=4, log_type="install", installs=1, install_id_unique1=2000,
                   log_created=ts("2026-04-10 13:00:00")),
        conversion(log_id=5, log_type="event", revenues_usd=3, install_id_unique1=2000,
                   log_created=ts("2026-04-18 09:00:00")),
    ]
    t = make_tables(spark, log_conversions=rows)
    r = cohorts.install_to_first_purchase(t, P).first()
    assert (r["installs"], r["payers"]) == (2, 2)
    assert r["avg_days_to_first_purchase"] == pytest.approx(7.5)
    d = cohorts.payer_conversion_by_device(t, P).first()
    assert (d["installs"], d["payers_7d"], d["payers_30d"]) == (2, 1, 2)


def test_reengagement_retention_counts_later_days_only(spark):
    def anchor(log_id, user, when):
        return conversion(log_id=log_id, log_type="open", is_reengagement=1, reengagement_publisher_id=2,
                          install_id_unique1=user, log_created=ts(when))

    rows = [
        anchor(1, 1, "2026-04-05 10:00:00"),
        conversion(log_id=2, log_type="open", install_id_unique1=1, log_created=ts("2026-04-05 23:00:00")),
        conversion(log_id=3, log_type="open", install_id_unique1=1, log_created=ts("2026-04-12 08:00:00")),
        anchor(4, 2, "2026-04-05 10:00:00"),
        conversion(log_id=5, log_type="open", install_id_unique1=2, log_created=ts("2026-04-20 08:00:00")),
        anchor(6, 3, "2026-04-05 10:00:00"),
    ]
    r = engagement.reengagement_retention(make_tables(spark, log_conversions=rows), P).first()
    assert (r["reengaged_users"], r["retained_7d"], r["retained_30d"]) == (3, 1, 2)


def test_touch_latency_buckets(spark):
    touches = [
        touch(log_id=50, log_created=ts("2026-04-05 09:59:30")),
        touch(log_id=51, log_created=ts("2026-04-04 09:00:00")),
    ]
    rows = [
        conversion(log_id=1, log_type="open", is_reengagement=1, reengagement_publisher_id=2,
                   reengagement_attributable_id_unique1=50, log_created=ts("2026-04-05 10:00:00")),
        conversion(log_id=2, log_type="open", is_reengagement=1, reengagement_publisher_id=2,
                   reengagement_attributable_id_unique1=51, log_created=ts("2026-04-05 10:00:00")),
        conversion(log_id=3, log_type="open", is_reengagement=1, reengagement_publisher_id=2,
                   reengagement_attributable_id_unique1=99, log_created=ts("2026-04-05 10:00:00")),
    ]
    t = make_tables(spark, log_conversions=rows, log_attributables=touches + touches[:1])
    r = engagement.reengagement_touch_latency(t, P).first()
    assert (r["anchors"], r["with_touch"], r["within_minute"], r["later"]) == (3, 2, 1, 1)


def test_refunds_are_split_from_gross_revenue(spark):
    rows = [
        conversion(log_id=1, log_type="event", install_id_unique1=1, revenues_usd=5),
        conversion(log_id=2, log_type="event", install_id_unique1=1, revenues_usd=-2),
        conversion(log_id=3, log_type="event", install_id_unique1=2, revenues_usd=-1),
        conversion(log_id=4, log_type="event", install_id_unique1=None, revenues_usd=4),
    ]
    r = activity.revenue_and_refunds_daily(make_tables(spark, log_conversions=rows), P).first()
    assert (r["gross_revenue"], r["refunds"], r["net_revenue"]) == (9.0, 3.0, 6.0)
    assert (r["paying_users"], r["refunded_users"]) == (1, 2)


def test_activity_without_an_age_counts_as_age_zero(spark):
    anchor = conversion(log_id=10, log_type="open", is_reengagement=1, reengagement_id=10, reengagement_interval_day=0,
                        reengagement_publisher_id=2, reengagement_attributable_type="impression")
    follower = {"log_type": "event", "reengagement_id": 10, "reengagement_publisher_id": 2, "revenues_usd": 2}
    rows = [
        anchor,
        conversion(log_id=11, reengagement_interval_day=None, **follower),
        conversion(log_id=12, reengagement_interval_day=3, **follower),
    ]
    out = cohorts.reengagement_value_curve(make_tables(spark, log_conversions=rows), P).collect()
    revenue: dict[int, float] = {}
    for r in out:
        revenue[r["cohort_interval_day"]] = revenue.get(r["cohort_interval_day"], 0.0) + r["revenues"]
        assert (r["reengagements"], r["revenues_total"]) == (1, 4.0)
    assert revenue == {0: 2.0, 3: 2.0}
    assert sum(r["view_through_reengagements"] for r in out) == 1


def test_columns_without_ids_have_a_row_of_zeros(spark):
    rows = [conversion(log_id=1, site_id=77, country_code=None), conversion(log_id=2, site_id=77, country_code=None)]
    out = quality.lookup_miss_counts(make_tables(spark, log_conversions=rows)).collect()
    found = {r["checked_column"]: tuple(r)[1:] for r in out}
    assert len(out) == 6 and found["site_id"] == (2, 2, 1)
    assert found["campaign_id"] == found["country_code"] == (0, 0, 0)


def test_restated_numbers_list_only_what_changed(spark):
    log = [
        conversion(log_id=1),
        conversion(log_id=2, install_id_unique1=8, site_id=43, revenues_usd=3, log_type="event"),
        conversion(log_id=3, install_id_unique1=9, install_publisher_id=None),
    ]
    late = [
        conversion(log_id=4, install_id_unique1=8, site_id=43, revenues_usd=2, log_type="event"),
        conversion(log_id=5, install_id_unique1=9, install_publisher_id=None),
        conversion(log_id=6, install_id_unique1=5, site_id=44),
    ]
    before, after = (
        activity.daily_active_users_all_tenants(make_tables(spark, log_conversions=rows)) for rows in (log, log + late)
    )
    out = {r["site_id"]: r for r in activity.restated_daily_numbers(before, after).collect()}
    assert {k: r["change"] for k, r in out.items()} == {43: "changed", 44: "added"}
    assert (out[43]["revenues_before"], out[43]["revenues_after"], out[43]["users_after"]) == (3.0, 5.0, 1)
    assert (out[44]["users_before"], out[44]["users_after"]) == (None, 1)


def test_sessions_are_built_in_one_sort_without_grouping(spark):
    times = ["12:00:00", "12:30:00", "12:30:00", "13:00:01", "13:00:01"]
    rows = [
        conversion(log_id=i, log_created=ts(f"2026-04-10 {t}"), events=i, revenues_usd=i)
        for i, t in zip([5, 4, 4, 3, 2], times, strict=True)
    ]
    sessions = users.user_sessions(make_tables(spark, log_conversions=rows))
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan
    found = sorted((r["session_start"], r["session_end"], r["row_count"], r["events"], r["revenue"]) for r in sessions.collect())
    noon, half, one = (ts(f"2026-04-10 {t}") for t in (times[0], times[1], times[3]))
    assert found == [(noon, half, 2, 9, 9.0), (one, one, 2, 5, 5.0)]
