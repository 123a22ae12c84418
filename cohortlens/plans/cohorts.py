"""Cohort reports: lifetime value, retention and re-engagement value curves.

A cohort is anchored on an install (or a re-engagement) inside the report
window; its activity is followed up to a horizon of ``n`` days after the window
end, so early cohorts get more days than late ones.

The self-joins pre-aggregate both sides before joining: activity to one row per
(user, age) and anchors to one row per (user, cohort) with a multiplicity. A bot
device with thousands of rows is then one row per age in the join, and the
pairing semantics (every anchor row pairs with every activity row) are kept by
multiplying sums by the anchor multiplicity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.expressions import (
    ORGANIC,
    day_of,
    effective_publisher,
    period_24h,
    period_calendar,
    safe_ratio,
    to_double,
    week_label,
)
from cohortlens.functions.filters import (
    conversions,
    for_tenant,
    in_cohort,
    in_window,
    of_types,
    reengaged,
    valid_traffic,
)
from cohortlens.operators.aggregates import count_where
from cohortlens.operators.joins import join_reengagement_activity, lookup, lookup_geo, publisher_attrs, site_names
from cohortlens.operators.windows import cohort_running_sum, cohort_total
from cohortlens.plans.params import ReportParams


def _tenant_keys(params: ReportParams) -> list[str]:
    return ["advertiser_id"] if params.advertiser_id is None else []


def _advertiser(params: ReportParams):
    if params.advertiser_id is None:
        return F.col("advertiser_id").cast("bigint").alias("advertiser_id")
    return F.lit(params.advertiser_id).cast("bigint").alias("advertiser_id")


def lifetime_value(tables, params: ReportParams) -> DataFrame:
    """Installs, events, revenue and cost by app, package, effective
    publisher, install date and stored age, over a 31-day horizon."""
    rows = conversions(tables, params, debug=False, test=False, window_col=None)
    rows = in_cohort(rows, params, 31)
    rows = rows.select(
        "advertiser_id",
        "site_id",
        "package_name",
        effective_publisher("reengagement_publisher_id", "install_publisher_id").alias("publisher_id"),
        day_of("install_created").alias("date"),
        "install_interval_day",
        "installs",
        "events",
        "revenues_usd",
        "costs",
    )
    keys = [*_tenant_keys(params), "site_id", "package_name", "publisher_id", "date", "install_interval_day"]
    agg = rows.groupBy(*keys).agg(
        F.sum("installs").alias("installs"),
        F.sum("events").alias("events"),
        F.sum("revenues_usd").alias("revenues"),
        F.sum("costs").alias("costs"),
    )
    agg = site_names(agg, tables, params.advertiser_id)
    agg = publisher_attrs(agg, tables, "publisher_id", {"name": "publisher_name", "ad_network_id": "ad_network_id"})
    return agg.select(
        _advertiser(params),
        "site_id",
        "site_name",
        "package_name",
        "publisher_id",
        F.coalesce("publisher_name", F.lit(ORGANIC)).alias("publisher_name"),
        "ad_network_id",
        "date",
        F.col("install_interval_day").cast("bigint").alias("install_interval_day"),
        F.col("installs").cast("bigint").alias("installs"),
        F.col("events").cast("bigint").alias("events"),
        to_double("revenues").alias("revenues"),
        to_double("costs").alias("costs"),
    )


def lifetime_value_geo(tables, params: ReportParams) -> DataFrame:
    """All-time value of the window's install cohort per country, region
    (hidden) and postal code, with the country name and the coordinates of every
    postal-code row matching all three codes."""
    rows = conversions(tables, params, debug=False, test=False, window_col=None)
    rows = in_cohort(rows, params, None)
    agg = rows.groupBy(*_tenant_keys(params), "country_code", "region_code", "postal_code").agg(
        F.sum("installs").alias("installs"),
        F.sum("events").alias("events"),
        F.sum("revenues_usd").alias("revenues"),
        F.sum("costs").alias("costs"),
        F.sum("opens").alias("opens"),
    )
    agg = lookup(agg, tables, "countries", {"country_code": "code"}, {"name": "country"})
    agg = lookup_geo(agg, tables, {"latitude": "latitude", "longitude": "longitude"})
    return agg.select(
        _advertiser(params),
        "country",
        "postal_code",
        "latitude",
        "longitude",
        F.col("installs").cast("bigint").alias("installs"),
        F.col("events").cast("bigint").alias("events"),
        to_double("revenues").alias("revenues"),
        to_double("costs").alias("costs"),
        F.col("opens").cast("bigint").alias("opens"),
    )


def retention_rows(log: DataFrame, params: ReportParams) -> DataFrame:
    """Install and open rows of the window's install cohorts within 30 days."""
    rows = for_tenant(log, params.advertiser_id)
    rows = of_types(valid_traffic(rows), ("install", "open"))
    rows = in_cohort(rows, params, 30)
    return rows.select(
        "advertiser_id",
        "site_id",
        "package_name",
        "install_publisher_id",
        "campaign_id",
        day_of("install_created").alias("date"),
        period_24h("install_created", "log_created").alias("period"),
        "install_id_unique1",
    )


def retention_keys(params: ReportParams) -> list[str]:
    return [*_tenant_keys(params), "site_id", "package_name", "install_publisher_id", "date", "period"]


def retention_pairs(rows: DataFrame, params: ReportParams) -> DataFrame:
    """Distinct (retention group, user) pairs of retention rows; pairs of
    disjoint row sets merge by a distinct union."""
    return rows.select(*retention_keys(params), "install_id_unique1").distinct()


def retention_from_pairs(pairs: DataFrame, tables, params: ReportParams) -> DataFrame:
    keys = retention_keys(params)
    agg = pairs.groupBy(*keys).agg(F.count("install_id_unique1").alias("retained_users"))
    agg = site_names(agg, tables, params.advertiser_id)
    agg = publisher_attrs(agg, tables, "install_publisher_id", {"name": "publisher_name"})
    return agg.select(
        _advertiser(params),
        "site_id",
        "site_name",
        "install_publisher_id",
        "publisher_name",
        "date",
        "period",
        "retained_users",
    )


def retention_24h(tables, params: ReportParams) -> DataFrame:
    """Distinct users active in each 24-hour period after install, per app,
    package (hidden), install publisher and install date. Counts, not rates;
    periods without activity have no row."""
    pairs = retention_pairs(retention_rows(tables.table("log_conversions"), params), params)
    return retention_from_pairs(pairs, tables, params)


def _retention_rate(tables, params: ReportParams, cohort: list[str]) -> DataFrame:
    rows = retention_rows(tables.table("log_conversions"), params).filter(F.col("install_id_unique1").isNotNull())
    per_user = rows.select(*cohort, "period", "install_id_unique1").distinct()
    retained = per_user.groupBy(*cohort, "period").agg(F.count(F.lit(1)).alias("retained_users"))
    sizes = (
        per_user.select(*cohort, "install_id_unique1")
        .distinct()
        .groupBy(*[F.col(c).alias(f"c_{c}") for c in cohort])
        .agg(F.count(F.lit(1)).alias("cohort_users"))
    )
    cond = None
    for c in cohort:
        e = retained[c].eqNullSafe(sizes[f"c_{c}"])
        cond = e if cond is None else cond & e
    out = retained.join(sizes, cond, "inner")
    return out.select(
        *cohort,
        "period",
        "cohort_users",
        "retained_users",
        (F.col("retained_users") / F.col("cohort_users")).alias("retention"),
    )


def retention_rate_24h(tables, params: ReportParams) -> DataFrame:
    """Share of each install cohort's users active in each 24-hour period."""
    return _retention_rate(tables, params, ["site_id", "install_publisher_id", "date"])


def retention_rate_by_campaign(tables, params: ReportParams) -> DataFrame:
    """Share of each campaign's install cohort active in each 24-hour period,
    per app, install campaign (0 is organic) and install date: which campaigns
    bring users who come back, not just installs."""
    return _retention_rate(tables, params, ["site_id", "campaign_id", "date"])


def _cohort_revenue_rows(tables, params: ReportParams) -> DataFrame:
    rows = conversions(tables, params, types=None, window_col=None)
    rows = in_cohort(rows, params, 30, inclusive_end=True)
    return rows.select(
        "advertiser_id",
        "site_id",
        "install_publisher_id",
        day_of("install_created").alias("date"),
        period_calendar("install_created", "log_created").alias("period"),
        "revenues_usd",
        "events",
    )


def cohort_revenue(tables, params: ReportParams) -> DataFrame:
    """Revenue and events by app (hidden), install publisher, install date
    and calendar-day period (days 0 and 1 merge); activity up to midnight of the
    horizon's last day, inclusive."""
    keys = [*_tenant_keys(params), "site_id", "install_publisher_id", "date", "period"]
    agg = _cohort_revenue_rows(tables, params).groupBy(*keys).agg(
        F.sum("revenues_usd").alias("revenue"), F.sum("events").alias("events")
    )
    agg = site_names(agg, tables, params.advertiser_id)
    agg = publisher_attrs(agg, tables, "install_publisher_id", {"name": "name"})
    return agg.select(
        _advertiser(params),
        "site_name",
        "date",
        "period",
        to_double("revenue").alias("revenue"),
        F.col("events").cast("bigint").alias("events"),
        "name",
    )


def cohort_revenue_cumulative(tables, params: ReportParams) -> DataFrame:
    """Revenue and events per period of each install cohort with running totals."""
    cohort = ["site_id", "install_publisher_id", "date"]
    agg = _cohort_revenue_rows(tables, params).groupBy(*cohort, "period").agg(
        F.coalesce(F.sum("revenues_usd"), F.lit(0).cast("decimal(18,6)")).alias("revenue"),
        F.sum("events").cast("bigint").alias("events"),
    )
    order = [F.col("period").asc_nulls_first()]
    return agg.select(
        *cohort,
        "period",
        to_double("revenue").alias("revenue"),
        "events",
        to_double(cohort_running_sum("revenue", cohort, order)).alias("revenue_cum"),
        cohort_running_sum("events", cohort, order).cast("bigint").alias("events_cum"),
    )


def ltv_anchors(log: DataFrame, params: ReportParams, source: str = "install_publisher_id") -> DataFrame:
    """Install rows of the window counted per (user, cohort); counts of disjoint
    row sets merge by summing ``n``. ``source`` is the cohort's acquisition
    column (install publisher or campaign)."""
    base = valid_traffic(for_tenant(log, params.advertiser_id))
    return (
        in_window(base.filter(F.col("log_type") == "install"), "log_created", params.start, params.end)
        .filter(F.col("install_id_unique1").isNotNull())
        .groupBy(
            *_tenant_keys(params),
            "install_id_unique1",
            "site_id",
            source,
            day_of("log_created").alias("date"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


def ltv_activity(log: DataFrame, params: ReportParams) -> DataFrame:
    """Activity within 30 days of the window end summed per (user, age); sums of
    disjoint row sets merge by summing again."""
    base = valid_traffic(for_tenant(log, params.advertiser_id))
    return (
        in_window(base, "log_created", params.start, params.end, 30)
        .filter(F.col("install_id_unique1").isNotNull())
        .groupBy(*_tenant_keys(params), "install_id_unique1", F.col("install_interval_day").alias("age"))
        .agg(
            F.sum("installs").alias("a_installs"),
            F.sum("revenues_usd").alias("a_revenues"),
            F.sum("events").alias("a_events"),
        )
    )


def ltv_curve_from(anchors: DataFrame, activity: DataFrame, tables, params: ReportParams) -> DataFrame:
    """Pair anchors with activity of the same user and build the cohort curve."""
    tk = _tenant_keys(params)
    pairs = anchors.join(activity, [*tk, "install_id_unique1"], "inner")
    cohort = [*tk, "site_id", "install_publisher_id", "date"]
    agg = pairs.groupBy(*cohort, "age").agg(
        F.sum(F.col("a_installs") * F.col("n")).alias("installs1"),
        F.sum(F.col("a_revenues") * F.col("n")).alias("revenues"),
        F.sum(F.col("a_events") * F.col("n")).alias("events"),
    )
    order = [F.col("age").asc_nulls_first()]
    curve = agg.select(
        *cohort,
        "age",
        "installs1",
        "revenues",
        "events",
        cohort_total("installs1", cohort).alias("installs"),
        cohort_total("revenues", cohort).alias("revenues_total"),
        cohort_total("events", cohort).alias("events_total"),
        cohort_running_sum("revenues", cohort, order).alias("revenues_cum"),
        cohort_running_sum("events", cohort, order).alias("events_cum"),
    )
    curve = site_names(curve, tables, params.advertiser_id)
    curve = publisher_attrs(
        curve,
        tables,
        "install_publisher_id",
        {"name": "install_publisher_name", "ad_network_id": "install_ad_network_id"},
    )
    return curve.select(
        _advertiser(params),
        "site_id",
        "site_name",
        "install_publisher_id",
        "install_publisher_name",
        "install_ad_network_id",
        "date",
        F.col("age").cast("bigint").alias("cohort_interval_day"),
        F.col("installs1").cast("bigint").alias("installs1"),
        F.col("installs").cast("bigint").alias("installs"),
        to_double("revenues_total").alias("revenues_total"),
        F.col("events_total").cast("bigint").alias("events_total"),
        to_double("revenues_cum").alias("revenues_cum"),
        F.col("events_cum").cast("bigint").alias("events_cum"),
        to_double("revenues").alias("revenues"),
        F.col("events").cast("bigint").alias("events"),
    )


def install_ltv_curve(tables, params: ReportParams) -> DataFrame:
    """Per install cohort (app, install publisher, install date), the
    activity of its users by age: that age's installs, revenue and events, their
    running sums by age (NULL age first) and the cohort totals.

    Every install row pairs with every activity row of the same user, so a user
    with two install rows counts twice.
    """
    log = tables.table("log_conversions")
    return ltv_curve_from(ltv_anchors(log, params), ltv_activity(log, params), tables, params)


def publisher_revenue_per_install(tables, params: ReportParams) -> DataFrame:
    """Revenue per install of each install publisher's weekly install cohorts at
    7 and 30 days: installs in the window by publisher and install week (weeks
    labelled by the Sunday before), and the revenue of those installs' users at
    stored ages 0-6 and 0-29, divided by the installs. Ranks partners by the
    value of the users they bring, not their install counts."""
    log = tables.table("log_conversions")
    anchors = ltv_anchors(log, params)
    activity = ltv_activity(log, params).filter(F.col("age").between(0, 29))
    activity = activity.groupBy(*_tenant_keys(params), "install_id_unique1").agg(
        F.sum(F.when(F.col("age") <= 6, F.col("a_revenues"))).alias("rev7"),
        F.sum("a_revenues").alias("rev30"),
    )
    keys = [*_tenant_keys(params), "install_publisher_id", week_label("date").alias("week")]
    installs = anchors.groupBy(*keys).agg(F.sum("n").alias("installs"))
    pairs = anchors.join(activity, [*_tenant_keys(params), "install_id_unique1"], "inner")
    revenue = pairs.groupBy(*keys).agg(
        F.sum(F.col("rev7") * F.col("n")).alias("rev7"), F.sum(F.col("rev30") * F.col("n")).alias("rev30")
    )
    on = [*_tenant_keys(params), "install_publisher_id", "week"]
    revenue = revenue.select(*[F.col(k).alias(f"r_{k}") for k in on], "rev7", "rev30")
    cond = None
    for k in on:  # a NULL publisher is a group of its own
        e = installs[k].eqNullSafe(revenue[f"r_{k}"])
        cond = e if cond is None else cond & e
    joined = installs.join(revenue, cond, "left")
    rev7 = F.coalesce(to_double("rev7"), F.lit(0.0))
    rev30 = F.coalesce(to_double("rev30"), F.lit(0.0))
    return joined.select(
        "install_publisher_id",
        "week",
        F.col("installs").cast("bigint").alias("installs"),
        rev7.alias("revenue_7d"),
        rev30.alias("revenue_30d"),
        (rev7 / F.col("installs")).alias("revenue_per_install_7d"),
        (rev30 / F.col("installs")).alias("revenue_per_install_30d"),
    )


def first_purchase_days(tables, params: ReportParams, attrs: list[str]) -> DataFrame:
    """One row per user installed in the window: ``attrs`` of their earliest
    install row (ties go to the lower values, NULL first), the install day and
    the first day with revenue > 0 on or after it, within 30 days of the window
    end (NULL when none).

    Users are reduced to one install row and to their distinct paying days
    before they meet, so the join is one install against a few days per user.
    """
    valid = valid_traffic(for_tenant(tables.table("log_conversions"), params.advertiser_id)).filter(
        F.col("install_id_unique1").isNotNull()
    )
    first = (
        in_window(valid.filter(F.col("log_type") == "install"), "log_created", params.start, params.end)
        .groupBy("install_id_unique1")
        .agg(F.min(F.struct("log_created", *attrs)).alias("first"))
        .select(
            "install_id_unique1",
            *[F.col(f"first.{a}").alias(a) for a in attrs],
            day_of("first.log_created").alias("install_day"),
        )
    )
    pay_days = (
        in_window(valid.filter(F.col("revenues_usd") > 0), "log_created", params.start, params.end, 31)
        .select("install_id_unique1", day_of("log_created").alias("pay_day"))
        .distinct()
    )
    paid = (
        first.join(pay_days, "install_id_unique1")
        .filter(F.col("pay_day") >= F.col("install_day"))
        .groupBy("install_id_unique1")
        .agg(F.min("pay_day").alias("first_pay_day"))
    )
    return first.join(paid, "install_id_unique1", "left")


def install_to_first_purchase(tables, params: ReportParams) -> DataFrame:
    """How fast installs start paying, per install publisher and install week:
    installs (users, counted once under their earliest install), payers, the
    paying share and the mean days from install day to first purchase day."""
    users = first_purchase_days(tables, params, ["install_publisher_id"])
    days = F.datediff("first_pay_day", "install_day")
    agg = users.groupBy("install_publisher_id", week_label("install_day").alias("week")).agg(
        F.count(F.lit(1)).alias("installs"),
        F.count("first_pay_day").alias("payers"),
        F.avg(days).alias("avg_days_to_first_purchase"),
    )
    return agg.select(
        "install_publisher_id",
        "week",
        "installs",
        "payers",
        (F.col("payers") / F.col("installs")).alias("pay_share"),
        "avg_days_to_first_purchase",
    )


def payer_conversion_by_device(tables, params: ReportParams) -> DataFrame:
    """Share of installs that pay within 7 and 30 days of the install day, per
    device type and carrier of the install row (text as stored, NULL a group)."""
    users = first_purchase_days(tables, params, ["device_type", "device_carrier"])
    days = F.datediff("first_pay_day", "install_day")
    agg = users.groupBy("device_type", "device_carrier").agg(
        F.count(F.lit(1)).alias("installs"),
        count_where(days <= 7).alias("payers_7d"),
        count_where(days <= 30).alias("payers_30d"),
    )
    return agg.select(
        "device_type",
        "device_carrier",
        "installs",
        "payers_7d",
        "payers_30d",
        (F.col("payers_7d") / F.col("installs")).alias("pay_share_7d"),
        (F.col("payers_30d") / F.col("installs")).alias("pay_share_30d"),
    )


def campaign_ltv_curve(tables, params: ReportParams) -> DataFrame:
    """The install LTV curve per install campaign: per (app, campaign, install
    date) cohort and age, that age's revenue, the running revenue, the cohort's
    installs and cumulative revenue per install. Pairing and sums follow
    :func:`install_ltv_curve`; only the cohort's acquisition key differs."""
    log = tables.table("log_conversions")
    anchors = ltv_anchors(log, params, "campaign_id")
    pairs = anchors.join(ltv_activity(log, params), [*_tenant_keys(params), "install_id_unique1"], "inner")
    cohort = [*_tenant_keys(params), "site_id", "campaign_id", "date"]
    agg = pairs.groupBy(*cohort, "age").agg(
        F.sum(F.col("a_installs") * F.col("n")).alias("installs1"),
        F.sum(F.col("a_revenues") * F.col("n")).alias("revenues"),
    )
    order = [F.col("age").asc_nulls_first()]
    installs = cohort_total("installs1", cohort)
    cum = cohort_running_sum("revenues", cohort, order)
    return agg.select(
        *cohort,
        F.col("age").cast("bigint").alias("cohort_interval_day"),
        installs.cast("bigint").alias("installs"),
        to_double("revenues").alias("revenues"),
        to_double(cum).alias("revenues_cum"),
        F.when(installs != 0, to_double(cum) / installs).alias("ltv_per_install"),
    )


def ltv_per_install_curve(tables, params: ReportParams) -> DataFrame:
    """Cumulative revenue per cohort install by age, from the install LTV curve."""
    curve = install_ltv_curve(tables, params)
    return curve.select(
        "site_id",
        "install_publisher_id",
        "date",
        "cohort_interval_day",
        "installs",
        "revenues_cum",
        F.when(F.col("installs") != 0, F.col("revenues_cum") / F.col("installs")).alias("ltv_per_install"),
    )


def reengagement_value_curve(tables, params: ReportParams) -> DataFrame:
    """Revenue curve of each re-engagement cohort by age in days.

    Anchors are re-engagement rows; activity is every row flagged or linked to an
    anchor, summed per (anchor id, age). An anchor without activity gives one row
    of age 0 and zeros. Totals and the running revenue sum are over the coarser
    (app, publisher, date) key, ordered by age, package and network.
    """
    tk = _tenant_keys(params)
    base = conversions(tables, params, types=("open", "event"))
    anchors = (
        base.filter(F.col("is_reengagement") == 1)
        .groupBy(
            *tk,
            F.col("log_id").alias("anchor_id"),
            "site_id",
            "package_name",
            "reengagement_publisher_id",
            "reengagement_ad_network_id",
            day_of("log_created").alias("date"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    is_anchor = F.col("is_reengagement") == 1
    activity = (
        reengaged(base)
        .groupBy(*tk, F.col("reengagement_id").alias("anchor_id"), "reengagement_interval_day")
        .agg(
            count_where(is_anchor & (F.col("reengagement_attributable_type") == "impression")).alias("a_view"),
            count_where(is_anchor & (F.col("reengagement_attributable_type") == "click")).alias("a_click"),
            F.sum("is_reengagement").alias("a_reeng"),
            F.sum("revenues_usd").alias("a_rev"),
        )
    )
    zero = F.lit(0).cast("bigint")
    joined = join_reengagement_activity(
        anchors,
        activity,
        [*tk, "anchor_id"],
        {
            "reengagement_interval_day": F.lit(0),
            "a_view": zero,
            "a_click": zero,
            "a_reeng": zero,
            "a_rev": F.lit(0).cast("decimal(18,6)"),
        },
    )
    keys = [*tk, "site_id", "package_name", "reengagement_publisher_id", "reengagement_ad_network_id", "date"]
    agg = joined.groupBy(*keys, F.col("reengagement_interval_day").alias("age")).agg(
        F.sum(F.col("a_view") * F.col("n")).alias("view"),
        F.sum(F.col("a_click") * F.col("n")).alias("click"),
        F.sum(F.col("a_reeng") * F.col("n")).alias("reeng"),
        F.sum(F.col("a_rev") * F.col("n")).alias("revenues"),
    )
    part = [*tk, "site_id", "reengagement_publisher_id", "date"]
    order = [
        F.col("age").asc_nulls_first(),
        F.col("package_name").asc_nulls_first(),
        F.col("reengagement_ad_network_id").asc_nulls_first(),
    ]
    curve = agg.select(
        *keys,
        "age",
        "view",
        "click",
        "revenues",
        cohort_total("reeng", part).alias("reengagements"),
        cohort_total("revenues", part).alias("revenues_total"),
        cohort_running_sum("revenues", part, order).alias("revenues_cum"),
    )
    curve = site_names(curve, tables, params.advertiser_id)
    curve = publisher_attrs(curve, tables, "reengagement_publisher_id", {"name": "reengagement_publisher_name"})
    return curve.select(
        _advertiser(params),
        "site_id",
        "site_name",
        "package_name",
        "reengagement_publisher_id",
        "reengagement_publisher_name",
        "reengagement_ad_network_id",
        "date",
        F.col("age").cast("bigint").alias("cohort_interval_day"),
        F.col("reengagements").cast("bigint").alias("reengagements"),
        to_double("revenues_total").alias("revenues_total"),
        F.col("view").cast("bigint").alias("view_through_reengagements"),
        F.col("click").cast("bigint").alias("click_through_reengagements"),
        to_double("revenues").alias("revenues"),
        to_double("revenues_cum").alias("revenues_cum"),
    )


def publisher_return_on_spend(tables, params: ReportParams) -> DataFrame:
    """Thirty-day revenue, cost and return on spend of the window's install
    cohort per install publisher."""
    rows = conversions(tables, params, window_col=None)
    rows = in_cohort(rows, params, 30)
    agg = rows.groupBy("install_publisher_id").agg(
        F.sum("installs").cast("bigint").alias("installs"),
        F.sum("costs").alias("cost"),
        F.coalesce(F.sum("revenues_usd"), F.lit(0).cast("decimal(18,6)")).alias("revenue"),
    )
    agg = publisher_attrs(agg, tables, "install_publisher_id", {"name": "publisher_name"})
    return agg.select(
        "install_publisher_id",
        F.coalesce("publisher_name", F.lit(ORGANIC)).alias("publisher_name"),
        "installs",
        to_double("cost").alias("cost"),
        to_double("revenue").alias("revenue"),
        safe_ratio(to_double("revenue"), to_double("cost")).alias("roas"),
    )


# DuckDB reference SQL for the default run (tenant 117, April 2026), used by tests.
LIFETIME_VALUE_SQL = """
SELECT 117::BIGINT AS advertiser_id, g.site_id, s.name AS site_name, g.package_name, g.publisher_id,
       COALESCE(p.name, 'Organic') AS publisher_name, p.ad_network_id, g.d AS date,
       CAST(g.install_interval_day AS BIGINT) AS install_interval_day, CAST(g.installs AS BIGINT) AS installs,
       CAST(g.events AS BIGINT) AS events, CAST(g.rev AS DOUBLE) AS revenues, CAST(g.cost AS DOUBLE) AS costs
FROM (
  SELECT site_id, package_name,
         CASE WHEN reengagement_publisher_id > 0 THEN reengagement_publisher_id ELSE install_publisher_id END AS publisher_id,
         CAST(install_created AS DATE) AS d, install_interval_day,
         SUM(installs) AS installs, SUM(events) AS events, SUM(revenues_usd) AS rev, SUM(costs) AS cost
  FROM log_conversions
  WHERE advertiser_id = 117 AND log_status = 'approved' AND log_type IN ('install', 'open', 'event')
    AND install_created >= TIMESTAMP '2026-04-01' AND install_created < TIMESTAMP '2026-05-01'
    AND log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-31'
  GROUP BY 1, 2, 3, 4, 5
) g
LEFT JOIN (SELECT id, name FROM sites WHERE advertiser_id = 117) s ON s.id = g.site_id
LEFT JOIN publishers p ON p.id = g.publisher_id
"""

LIFETIME_VALUE_GEO_SQL = """
SELECT 117::BIGINT AS advertiser_id, c.name AS country, g.postal_code, pc.latitude, pc.longitude,
       CAST(g.installs AS BIGINT) AS installs, CAST(g.events AS BIGINT) AS events,
       CAST(g.rev AS DOUBLE) AS revenues, CAST(g.cost AS DOUBLE) AS costs, CAST(g.opens AS BIGINT) AS opens
FROM (
  SELECT country_code, region_code, postal_code, SUM(installs) AS installs, SUM(events) AS events,
         SUM(revenues_usd) AS rev, SUM(costs) AS cost, SUM(opens) AS opens
  FROM log_conversions
  WHERE advertiser_id = 117 AND log_status = 'approved' AND log_type IN ('install', 'open', 'event')
    AND install_created >= TIMESTAMP '2026-04-01' AND install_created < TIMESTAMP '2026-05-01'
  GROUP BY 1, 2, 3
) g
LEFT JOIN countries c ON c.code = g.country_code
LEFT JOIN postal_codes pc
  ON pc.postal_code = g.postal_code AND pc.country_code = g.country_code AND pc.region_code = g.region_code
"""

_RETENTION_ROWS = """
  FROM log_conversions
  WHERE {tenant} log_type IN ('install', 'open') AND log_status = 'approved' AND debug_mode = 0
    AND test_profile_id = 0
    AND install_created >= TIMESTAMP '2026-04-01' AND install_created < TIMESTAMP '2026-05-01'
    AND log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-30'
"""

_PERIOD_24H = (
    "CASE WHEN date_sub('hour', install_created, log_created) <= 0 THEN 1 "
    "ELSE CAST(ceil(date_sub('hour', install_created, log_created) / 24) AS BIGINT) END"
)

RETENTION_24H_SQL = f"""
SELECT 117::BIGINT AS advertiser_id, g.site_id, s.name AS site_name, g.install_publisher_id,
       p.name AS publisher_name, g.d AS date, CAST(g.period AS BIGINT) AS period, g.retained_users
FROM (
  SELECT site_id, package_name, install_publisher_id, CAST(install_created AS DATE) AS d,
         {_PERIOD_24H} AS period, COUNT(DISTINCT install_id_unique1) AS retained_users
  {_RETENTION_ROWS.format(tenant="advertiser_id = 117 AND")}
  GROUP BY 1, 2, 3, 4, 5
) g
LEFT JOIN (SELECT id, name FROM sites WHERE advertiser_id = 117) s ON s.id = g.site_id
LEFT JOIN publishers p ON p.id = g.install_publisher_id
"""

RETENTION_24H_ALL_TENANTS_SQL = f"""
SELECT g.advertiser_id, g.site_id, s.name AS site_name, g.install_publisher_id,
       p.name AS publisher_name, g.d AS date, CAST(g.period AS BIGINT) AS period, g.retained_users
FROM (
  SELECT advertiser_id, site_id, package_name, install_publisher_id, CAST(install_created AS DATE) AS d,
         {_PERIOD_24H} AS period, COUNT(DISTINCT install_id_unique1) AS retained_users
  {_RETENTION_ROWS.format(tenant="")}
  GROUP BY 1, 2, 3, 4, 5, 6
) g
LEFT JOIN sites s ON s.id = g.site_id AND s.advertiser_id = g.advertiser_id
LEFT JOIN publishers p ON p.id = g.install_publisher_id
"""

RETENTION_RATE_24H_SQL = f"""
WITH r AS (
  SELECT site_id, install_publisher_id, CAST(install_created AS DATE) AS d, {_PERIOD_24H} AS period,
         install_id_unique1 AS u
  {_RETENTION_ROWS.format(tenant="advertiser_id = 117 AND")} AND install_id_unique1 IS NOT NULL
), per AS (
  SELECT site_id, install_publisher_id, d, period, COUNT(DISTINCT u) AS retained_users FROM r GROUP BY 1, 2, 3, 4
), coh AS (
  SELECT site_id, install_publisher_id, d, COUNT(DISTINCT u) AS cohort_users FROM r GROUP BY 1, 2, 3
)
SELECT per.site_id, per.install_publisher_id, per.d AS date, CAST(per.period AS BIGINT) AS period,
       coh.cohort_users, per.retained_users, per.retained_users / coh.cohort_users AS retention
FROM per JOIN coh ON per.site_id IS NOT DISTINCT FROM coh.site_id
  AND per.install_publisher_id IS NOT DISTINCT FROM coh.install_publisher_id AND per.d = coh.d
"""

_COHORT_REVENUE_ROWS = """
  FROM log_conversions
  WHERE advertiser_id = 117 AND log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
    AND install_created >= TIMESTAMP '2026-04-01' AND install_created < TIMESTAMP '2026-05-01'
    AND log_created BETWEEN TIMESTAMP '2026-04-01' AND TIMESTAMP '2026-05-30'
"""

_PERIOD_DAYS = (
    "CASE WHEN date_diff('day', CAST(install_created AS DATE), CAST(log_created AS DATE)) <= 0 THEN 1 "
    "ELSE date_diff('day', CAST(install_created AS DATE), CAST(log_created AS DATE)) END"
)

RETENTION_RATE_BY_CAMPAIGN_SQL = RETENTION_RATE_24H_SQL.replace("install_publisher_id", "campaign_id")

COHORT_REVENUE_SQL = f"""
SELECT 117::BIGINT AS advertiser_id, s.name AS site_name, g.d AS date, CAST(g.period AS BIGINT) AS period,
       CAST(g.rev AS DOUBLE) AS revenue, CAST(g.events AS BIGINT) AS events, p.name AS name
FROM (
  SELECT site_id, install_publisher_id, CAST(install_created AS DATE) AS d, {_PERIOD_DAYS} AS period,
         SUM(revenues_usd) AS rev, SUM(events) AS events
  {_COHORT_REVENUE_ROWS}
  GROUP BY 1, 2, 3, 4
) g
LEFT JOIN (SELECT id, name FROM sites WHERE advertiser_id = 117) s ON s.id = g.site_id
LEFT JOIN publishers p ON p.id = g.install_publisher_id
"""

COHORT_REVENUE_CUMULATIVE_SQL = f"""
SELECT site_id, install_publisher_id, d AS date, CAST(period AS BIGINT) AS period, CAST(rev AS DOUBLE) AS revenue,
       CAST(events AS BIGINT) AS events,
       CAST(SUM(rev) OVER (PARTITION BY site_id, install_publisher_id, d ORDER BY period
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS revenue_cum,
       CAST(SUM(events) OVER (PARTITION BY site_id, install_publisher_id, d ORDER BY period
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS events_cum
FROM (
  SELECT site_id, install_publisher_id, CAST(install_created AS DATE) AS d, {_PERIOD_DAYS} AS period,
         COALESCE(SUM(revenues_usd), 0) AS rev, SUM(events) AS events
  {_COHORT_REVENUE_ROWS}
  GROUP BY 1, 2, 3, 4
)
"""


def _ltv_sql(all_tenants: bool) -> str:
    tenant = "" if all_tenants else "advertiser_id = 117 AND"
    adv_key = "a.advertiser_id, " if all_tenants else ""
    adv_join = " AND x.advertiser_id = a.advertiser_id" if all_tenants else ""
    part = "g.site_id, g.install_publisher_id, g.d"
    if all_tenants:
        part = "g.advertiser_id, " + part
    site_join = (
        "LEFT JOIN sites s ON s.id = g.site_id AND s.advertiser_id = g.advertiser_id"
        if all_tenants
        else "LEFT JOIN (SELECT id, name FROM sites WHERE advertiser_id = 117) s ON s.id = g.site_id"
    )
    adv_out = "g.advertiser_id" if all_tenants else "117::BIGINT AS advertiser_id"
    return f"""
WITH base AS (
  SELECT * FROM log_conversions
  WHERE {tenant} log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
), anchors AS (
  SELECT * FROM base WHERE log_type = 'install'
    AND log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-01'
), act AS (
  SELECT * FROM base WHERE log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-30'
), g AS (
  SELECT {adv_key}a.site_id, a.install_publisher_id, CAST(a.log_created AS DATE) AS d, x.install_interval_day AS age,
         SUM(x.installs) AS installs1, SUM(x.revenues_usd) AS rev, SUM(x.events) AS ev
  FROM anchors a JOIN act x ON x.install_id_unique1 = a.install_id_unique1{adv_join}
  GROUP BY ALL
)
SELECT {adv_out}, g.site_id, s.name AS site_name, g.install_publisher_id, p.name AS install_publisher_name,
       p.ad_network_id AS install_ad_network_id, g.d AS date, CAST(g.age AS BIGINT) AS cohort_interval_day,
       CAST(g.installs1 AS BIGINT) AS installs1,
       CAST(SUM(g.installs1) OVER w AS BIGINT) AS installs,
       CAST(SUM(g.rev) OVER w AS DOUBLE) AS revenues_total,
       CAST(SUM(g.ev) OVER w AS BIGINT) AS events_total,
       CAST(SUM(g.rev) OVER (w ORDER BY g.age NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS revenues_cum,
       CAST(SUM(g.ev) OVER (w ORDER BY g.age NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS events_cum,
       CAST(g.rev AS DOUBLE) AS revenues, CAST(g.ev AS BIGINT) AS events
FROM g
{site_join}
LEFT JOIN publishers p ON p.id = g.install_publisher_id
WINDOW w AS (PARTITION BY {part})
"""


INSTALL_LTV_CURVE_SQL = _ltv_sql(False)
INSTALL_LTV_CURVE_ALL_TENANTS_SQL = _ltv_sql(True)

LTV_PER_INSTALL_CURVE_SQL = f"""
SELECT site_id, install_publisher_id, date, cohort_interval_day, installs, revenues_cum,
       CASE WHEN installs <> 0 THEN revenues_cum / installs END AS ltv_per_install
FROM ({INSTALL_LTV_CURVE_SQL})
"""


PUBLISHER_REVENUE_PER_INSTALL_SQL = """
WITH base AS (
  SELECT * FROM log_conversions
  WHERE advertiser_id = 117 AND log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
), anchors AS (
  SELECT install_id_unique1, install_publisher_id,
         CAST(log_created AS DATE) - CAST(isodow(CAST(log_created AS DATE)) AS INTEGER) AS week
  FROM base WHERE log_type = 'install' AND install_id_unique1 IS NOT NULL
    AND log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-01'
), act AS (
  SELECT install_id_unique1,
         SUM(revenues_usd) FILTER (WHERE install_interval_day BETWEEN 0 AND 6) AS rev7,
         SUM(revenues_usd) AS rev30
  FROM base WHERE log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-30'
    AND install_interval_day BETWEEN 0 AND 29 AND install_id_unique1 IS NOT NULL
  GROUP BY 1
), inst AS (
  SELECT install_publisher_id, week, COUNT(*) AS installs FROM anchors GROUP BY 1, 2
), rev AS (
  SELECT a.install_publisher_id, a.week, SUM(x.rev7) AS rev7, SUM(x.rev30) AS rev30
  FROM anchors a JOIN act x ON x.install_id_unique1 = a.install_id_unique1 GROUP BY 1, 2
)
SELECT i.install_publisher_id, i.week, i.installs,
       COALESCE(CAST(r.rev7 AS DOUBLE), 0.0) AS revenue_7d, COALESCE(CAST(r.rev30 AS DOUBLE), 0.0) AS revenue_30d,
       COALESCE(CAST(r.rev7 AS DOUBLE), 0.0) / i.installs AS revenue_per_install_7d,
       COALESCE(CAST(r.rev30 AS DOUBLE), 0.0) / i.installs AS revenue_per_install_30d
FROM inst i LEFT JOIN rev r
  ON r.install_publisher_id IS NOT DISTINCT FROM i.install_publisher_id AND r.week = i.week
"""

INSTALL_TO_FIRST_PURCHASE_SQL = """
WITH v AS (
  SELECT * FROM log_conversions
  WHERE advertiser_id = 117 AND log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
    AND install_id_unique1 IS NOT NULL
), ranked AS (
  SELECT install_id_unique1 AS u, install_publisher_id AS p, CAST(log_created AS DATE) AS d,
         ROW_NUMBER() OVER (PARTITION BY install_id_unique1
                            ORDER BY log_created, install_publisher_id NULLS FIRST) AS rn
  FROM v WHERE log_type = 'install'
    AND log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-01'
), first AS (
  SELECT u, p, d FROM ranked WHERE rn = 1
), pay AS (
  SELECT DISTINCT install_id_unique1 AS u, CAST(log_created AS DATE) AS d FROM v
  WHERE revenues_usd > 0 AND log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-31'
), users AS (
  SELECT f.u, f.p, f.d, (SELECT MIN(pay.d) FROM pay WHERE pay.u = f.u AND pay.d >= f.d) AS fp FROM first f
)
SELECT p AS install_publisher_id, d - CAST(isodow(d) AS INTEGER) AS week, COUNT(*) AS installs,
       COUNT(fp) AS payers, COUNT(fp) / COUNT(*) AS pay_share,
       AVG(fp - d) AS avg_days_to_first_purchase
FROM users GROUP BY 1, 2
"""

CAMPAIGN_LTV_CURVE_SQL = """
WITH base AS (
  SELECT * FROM log_conversions
  WHERE advertiser_id = 117 AND log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
), anchors AS (
  SELECT * FROM base WHERE log_type = 'install'
    AND log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-01'
), act AS (
  SELECT * FROM base WHERE log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-30'
), g AS (
  SELECT a.site_id, a.campaign_id, CAST(a.log_created AS DATE) AS d, x.install_interval_day AS age,
         SUM(x.installs) AS installs1, SUM(x.revenues_usd) AS rev
  FROM anchors a JOIN act x ON x.install_id_unique1 = a.install_id_unique1
  GROUP BY ALL
), c AS (
  SELECT *, SUM(installs1) OVER (PARTITION BY site_id, campaign_id, d) AS installs,
         SUM(rev) OVER (PARTITION BY site_id, campaign_id, d ORDER BY age NULLS FIRST
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM g
)
SELECT site_id, campaign_id, d AS date, CAST(age AS BIGINT) AS cohort_interval_day,
       CAST(installs AS BIGINT) AS installs, CAST(rev AS DOUBLE) AS revenues, CAST(cum AS DOUBLE) AS revenues_cum,
       CASE WHEN installs <> 0 THEN CAST(cum AS DOUBLE) / installs END AS ltv_per_install
FROM c
"""

PAYER_CONVERSION_BY_DEVICE_SQL = """
WITH v AS (
  SELECT * FROM log_conversions
  WHERE advertiser_id = 117 AND log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
    AND install_id_unique1 IS NOT NULL
), ranked AS (
  SELECT install_id_unique1 AS u, device_type, device_carrier, CAST(log_created AS DATE) AS d,
         ROW_NUMBER() OVER (PARTITION BY install_id_unique1
                            ORDER BY log_created, device_type NULLS FIRST, device_carrier NULLS FIRST) AS rn
  FROM v WHERE log_type = 'install'
    AND log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-01'
), first AS (
  SELECT u, device_type, device_carrier, d FROM ranked WHERE rn = 1
), pay AS (
  SELECT DISTINCT install_id_unique1 AS u, CAST(log_created AS DATE) AS d FROM v
  WHERE revenues_usd > 0 AND log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-31'
), users AS (
  SELECT f.*, (SELECT MIN(pay.d) FROM pay WHERE pay.u = f.u AND pay.d >= f.d) - f.d AS days FROM first f
)
SELECT device_type, device_carrier, COUNT(*) AS installs,
       COUNT(*) FILTER (WHERE days <= 7) AS payers_7d, COUNT(*) FILTER (WHERE days <= 30) AS payers_30d,
       COUNT(*) FILTER (WHERE days <= 7) / COUNT(*) AS pay_share_7d,
       COUNT(*) FILTER (WHERE days <= 30) / COUNT(*) AS pay_share_30d
FROM users GROUP BY 1, 2
"""

PUBLISHER_RETURN_ON_SPEND_SQL = """
SELECT g.install_publisher_id, COALESCE(p.name, 'Organic') AS publisher_name, CAST(g.installs AS BIGINT) AS installs,
       CAST(g.cost AS DOUBLE) AS cost, CAST(g.rev AS DOUBLE) AS revenue,
       CASE WHEN g.cost <> 0 THEN CAST(g.rev AS DOUBLE) / CAST(g.cost AS DOUBLE) END AS roas
FROM (
  SELECT install_publisher_id, SUM(installs) AS installs, SUM(costs) AS cost, COALESCE(SUM(revenues_usd), 0) AS rev
  FROM log_conversions
  WHERE advertiser_id = 117 AND log_status = 'approved' AND debug_mode = 0 AND test_profile_id = 0
    AND log_type IN ('install', 'open', 'event')
    AND install_created >= TIMESTAMP '2026-04-01' AND install_created < TIMESTAMP '2026-05-01'
    AND log_created >= TIMESTAMP '2026-04-01' AND log_created < TIMESTAMP '2026-05-30'
  GROUP BY 1
) g LEFT JOIN publishers p ON p.id = g.install_publisher_id
"""
